-- The cleaned drug names of both eras, one row per drug row that has one.
SELECT era, report_id, upper(trim(drugname, ' ')) AS drug, role_cod, drug_seq, nda_num
FROM (
    SELECT 'current' AS era, primaryid AS report_id, drugname, role_cod, drug_seq, nda_num FROM drug
    UNION ALL SELECT 'legacy', isr, drugname, role_cod, drug_seq, nda_num FROM drug_legacy
)
WHERE trim(drugname, ' ') <> ''
