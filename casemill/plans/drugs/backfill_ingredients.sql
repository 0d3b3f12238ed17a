SELECT era, report_id, drug_seq, drugname, coalesce(d.prod_ai, usual) AS prod_ai,
       CASE WHEN d.prod_ai IS NOT NULL THEN 'reported' WHEN usual IS NOT NULL THEN 'inferred' ELSE 'none' END AS origin
FROM (
    SELECT 'current' AS era, primaryid AS report_id, drug_seq, drugname, prod_ai FROM drug
    UNION ALL SELECT 'legacy', isr, drug_seq, drugname, NULL FROM drug_legacy
) d
LEFT JOIN (
    SELECT name, first(prod_ai ORDER BY n DESC, prod_ai) AS usual
    FROM (SELECT upper(trim(drugname, ' ')) AS name, prod_ai, count(*) AS n FROM drug GROUP BY ALL)
    WHERE name <> '' AND prod_ai IS NOT NULL
    GROUP BY ALL
) ON name = upper(trim(drugname, ' '))
