-- uses: split_lines, table_columns
-- The loadable lines of both eras, as a list of values in schema order and as a line of CSV.
WITH cells AS (
    SELECT era, table_name, file_name, line_no, schema_position,
           CASE column_name WHEN 'sex' THEN 'gndr_cod' WHEN 'lot_num' THEN 'lot_nbr' ELSE column_name END AS older_name,
           if(era = 'legacy', nullif(fields[schema_position], ''), coalesce(
               nullif(fields[-list_position(list_reverse(header), column_name)], ''),
               nullif(fields[-list_position(list_reverse(header), older_name)], '')
           )) AS cell
    FROM split_lines JOIN table_columns USING (table_name)
    WHERE is_data AND (era = 'legacy' OR found_fields = expected_fields)
)
SELECT era, table_name, file_name, line_no, list(cell ORDER BY schema_position) AS v,
       string_agg(
           if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, '')),
           ',' ORDER BY schema_position
       ) AS record
FROM cells
GROUP BY ALL
