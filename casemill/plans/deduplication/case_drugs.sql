-- uses: kept_cases, report_drugs
-- The distinct drugs of each unique case. Its standing identifies a case even if its id is null.
SELECT standing, d.drug, bool_or(role_cod = 'PS') AS is_primary, bool_or(role_cod IN ('PS', 'SS')) AS is_suspect
FROM kept_cases c JOIN report_drugs d ON d.era = c.detail_era AND d.report_id = c.detail_id
GROUP BY ALL
