-- The distinct cleaned reaction terms of each report.
SELECT DISTINCT era, report_id, upper(trim(pt, ' ')) AS reaction
FROM (SELECT 'current' AS era, primaryid AS report_id, pt FROM reac UNION ALL SELECT 'legacy', isr, pt FROM reac_legacy)
WHERE trim(pt, ' ') <> ''
