-- The well-formed lines of both editions of the product list.
SELECT file_name, line_no, f[1] AS ingredient, f[2] AS dfroute, f[3] AS trade_name, f[4] AS applicant,
       f[5] AS strength, f[6] AS appl_type, f[7] AS appl_no, f[8] AS product_no, f[9] AS te_code,
       f[10] AS approval_date, f[11] AS rld, f[12] AS rs, f[13] AS type, f[14] AS applicant_full_name
FROM (
    SELECT *, [nullif(field, '') FOR field IN string_split(regexp_replace(line, '\r$', ''), '~')] AS f
    FROM lookup_lines
    WHERE file_name IN ('products.txt', 'products_previous.txt') AND line_no > 1
)
WHERE len(f) = 14
