-- uses: dated_reports
WITH details AS (
    SELECT 'drug' AS table_name, 'current' AS era, primaryid AS report_id FROM drug
    UNION ALL SELECT 'reac', 'current', primaryid FROM reac
    UNION ALL SELECT 'outc', 'current', primaryid FROM outc
    UNION ALL SELECT 'drug_legacy', 'legacy', isr FROM drug_legacy
    UNION ALL SELECT 'reac_legacy', 'legacy', isr FROM reac_legacy
    UNION ALL SELECT 'outc_legacy', 'legacy', isr FROM outc_legacy
)
SELECT table_name, report_id, 'orphan' AS problem, count(*) AS detail_rows
FROM details ANTI JOIN dated_reports USING (era, report_id)
GROUP BY ALL
UNION ALL
SELECT *, 'no_details', 0
FROM (
    SELECT unnest(if(era = 'current', ['drug', 'reac'], ['drug_legacy', 'reac_legacy'])), report_id
    FROM dated_reports WHERE report_id IS NOT NULL
    EXCEPT SELECT table_name, report_id FROM details
)
