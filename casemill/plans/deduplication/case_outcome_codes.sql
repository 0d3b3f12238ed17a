-- uses: kept_cases
-- The distinct cleaned outcome codes of each unique case, as a sorted list.
SELECT standing, coalesce(list_sort(list(DISTINCT upper(code)) FILTER (code <> '')), []) AS codes
FROM kept_cases c
LEFT JOIN (
    SELECT 'current' AS era, primaryid AS report_id, trim(outc_cod, ' ') AS code FROM outc
    UNION ALL SELECT 'legacy', isr, trim(outc_cod, ' ') FROM outc_legacy
) o ON o.era = c.detail_era AND o.report_id = c.detail_id
GROUP BY standing
