SELECT 'current' AS era, primaryid AS report_id, upper(string_agg(drugname, '|' ORDER BY drugname)) AS drugname_list
FROM drug GROUP BY ALL
UNION ALL
SELECT 'legacy', isr, upper(string_agg(drugname, '|' ORDER BY drugname))
FROM drug_legacy GROUP BY ALL
