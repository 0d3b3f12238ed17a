-- uses: split_lines
SELECT era, file_name, table_name,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (is_data AND found_fields < expected_fields) AS short_lines,
       count(*) FILTER (is_data AND found_fields > expected_fields) AS long_lines,
       data_lines - if(era = 'current', short_lines + long_lines, 0) AS rows_written
FROM split_lines
GROUP BY era, file_name, table_name
