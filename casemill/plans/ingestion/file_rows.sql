-- uses: normalized_records, table_columns
-- The records of the release files, with the columns that deduplication and the analyses read.
PIVOT (
    SELECT era, table_name, file_name, line_no, column_name, v[schema_position] AS cell
    FROM normalized_records JOIN table_columns USING (table_name)
)
ON column_name IN (
    primaryid, isr, caseid, case_no, caseversion, i_f_code, i_f_cod, event_dt, fda_dt, age, sex, gndr_cod,
    reporter_country, drug_seq, role_cod, drugname, nda_num, pt, indi_drug_seq, indi_pt, rpsr_cod,
    dsg_drug_seq, start_dt, end_dt
)
USING any_value(cell)
