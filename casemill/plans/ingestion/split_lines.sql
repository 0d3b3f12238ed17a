-- uses: route_files, table_columns
-- Every line of a routed file with its fields, its file's header and the expected number of fields.
WITH content AS (
    SELECT era, file_name, table_name, line_no,
           regexp_replace(if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line), '\r$', '') AS line
    FROM release_lines JOIN route_files USING (era, file_name)
    WHERE status = 'routed'
), cut AS (
    SELECT *, [
        if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || '$', '("(?:[^"]|"")*"|[^$]*)\$', 1)
    ] AS fields
    FROM content
)
SELECT l.*, h.fields AS header, l.line_no > 1 AND l.line <> '' AS is_data, len(l.fields)::INTEGER AS found_fields,
       if(l.era = 'legacy', w.width, coalesce(len(h.fields), 0))::INTEGER AS expected_fields
FROM cut l
JOIN (SELECT table_name, count(*) AS width FROM table_columns GROUP BY ALL) w USING (table_name)
LEFT JOIN cut h ON h.era = l.era AND h.file_name = l.file_name AND h.line_no = 1
