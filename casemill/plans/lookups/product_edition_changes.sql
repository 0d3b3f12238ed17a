-- uses: product_editions
WITH products AS (
    SELECT *, [ingredient, dfroute, trade_name, applicant, strength, appl_type, te_code, approval_date,
               rld, rs, type, applicant_full_name] AS details
    FROM product_editions
    WHERE appl_no IS NOT NULL AND product_no IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, appl_no, product_no)
)
SELECT appl_no, product_no,
       CASE WHEN o.line_no IS NULL THEN 'added' WHEN n.line_no IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       if(change_type = 'changed', array_to_string(list_filter(
           ['ingredient', 'dfroute', 'trade_name', 'applicant', 'strength', 'appl_type', 'te_code', 'approval_date',
            'rld', 'rs', 'type', 'applicant_full_name'],
           lambda field, i: o.details[i] IS DISTINCT FROM n.details[i]
       ), ','), NULL) AS changed_fields,
       o.type AS old_type, n.type AS new_type
FROM (FROM products WHERE file_name = 'products_previous.txt') o
FULL JOIN (FROM products WHERE file_name = 'products.txt') n USING (appl_no, product_no)
WHERE o.details IS DISTINCT FROM n.details
