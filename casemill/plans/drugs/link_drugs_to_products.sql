-- uses: product_editions
SELECT d.*, appl_no, ingredient, trade_name,
       if(contains(dfroute, ';'), array_to_string(string_split(dfroute, ';')[:-2], ';'), NULL) AS drug_form
FROM (
    SELECT 'current' AS era, primaryid AS report_id, drug_seq, nda_num FROM drug
    UNION ALL SELECT 'legacy', isr, drug_seq, nda_num FROM drug_legacy
) d
LEFT JOIN (
    SELECT *, nullif(ltrim(regexp_extract(appl_no, '[0-9]+'), '0'), '') AS number
    FROM product_editions
    WHERE file_name = 'products.txt'
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY product_no NULLS LAST, line_no) = 1
) p ON p.number = ltrim(regexp_extract(nda_num, '[0-9]+'), '0')
WHERE nda_num IS NOT NULL
