-- uses: route_files, split_lines, table_columns
WITH found AS (
    SELECT file_name, column_name, max(place)::INTEGER AS header_position
    FROM (
        SELECT file_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
        FROM split_lines WHERE era = 'current' AND line_no = 1
    )
    WHERE column_name <> ''
    GROUP BY ALL
), wanted AS (
    SELECT file_name, column_name, schema_position
    FROM route_files JOIN table_columns USING (table_name) WHERE era = 'current'
)
SELECT file_name, column_name,
       CASE WHEN header_position IS NULL THEN 'missing'
            WHEN schema_position IS NOT NULL THEN 'present'
            WHEN (lower(file_name[1:4]), column_name) IN (('demo', 'gndr_cod'), ('drug', 'lot_nbr')) THEN 'alias'
            ELSE 'unknown' END AS status,
       header_position, schema_position
FROM found FULL JOIN wanted USING (file_name, column_name)
