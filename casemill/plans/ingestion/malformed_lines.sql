-- uses: split_lines
SELECT table_name, file_name, line_no, expected_fields, found_fields, line
FROM split_lines
WHERE era = 'current' AND is_data AND found_fields <> expected_fields
