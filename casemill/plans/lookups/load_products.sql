-- uses: product_editions
SELECT * EXCLUDE (file_name, line_no, parts),
       if(len(parts) > 1, array_to_string(parts[:-2], ';'), NULL) AS drug_form,
       if(len(parts) > 1, array_to_string(parts[2:], ';'), NULL) AS route
FROM (SELECT *, string_split(dfroute, ';') AS parts FROM product_editions WHERE file_name = 'products.txt')
