-- uses: normalized_records
SELECT table_name, file_name, line_no, record FROM normalized_records WHERE era = 'current'
