-- uses: raw_cases, file_rows
-- The detail records of the unique cases of the release files, each with the drug that it points at.
WITH records AS (
    SELECT c.standing, c.caseid, c.event_date, r.table_name, r.drugname, r.indi_pt, r.rpsr_cod,
           coalesce(r.drug_seq, r.indi_drug_seq, r.dsg_drug_seq) AS drug_seq,
           if(regexp_full_match(start_dt, '(19|20)[0-9]{6}'), try_strptime(start_dt, '%Y%m%d')::DATE, NULL) AS started,
           if(regexp_full_match(end_dt, '(19|20)[0-9]{6}'), try_strptime(end_dt, '%Y%m%d')::DATE, NULL) AS ended
    FROM raw_cases c JOIN file_rows r ON r.era = c.detail_era AND coalesce(r.isr, r.primaryid) = c.detail_id
)
SELECT r.*, nullif(upper(trim(d.drugname, ' ')), '') AS drug
FROM records r
LEFT JOIN records d ON d.table_name LIKE 'drug%' AND d.standing = r.standing AND d.drug_seq = r.drug_seq
