SELECT 'current' AS era, primaryid AS report_id, upper(string_agg(pt, '|' ORDER BY pt)) AS reac_pt_list
FROM reac GROUP BY ALL
UNION ALL
SELECT 'legacy', isr, upper(string_agg(pt, '|' ORDER BY pt))
FROM reac_legacy GROUP BY ALL
