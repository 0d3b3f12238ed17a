-- The report rows of both eras under shared names, with their valid eight-digit dates.
SELECT *, if(era = 'current', primaryid, isr) AS report_id,
       if(regexp_full_match(event_dt, '(19|20)[0-9]{6}'), try_strptime(event_dt, '%Y%m%d')::DATE, NULL) AS event_date,
       if(regexp_full_match(mfr_dt, '(19|20)[0-9]{6}'), try_strptime(mfr_dt, '%Y%m%d')::DATE, NULL) AS sender_date,
       if(regexp_full_match(fda_dt, '(19|20)[0-9]{6}'), try_strptime(fda_dt, '%Y%m%d')::DATE, NULL) AS receipt_date
FROM (
    SELECT 'current' AS era, * FROM demo
    UNION ALL BY NAME
    SELECT 'legacy' AS era, * RENAME (case_no AS caseid, i_f_cod AS i_f_code, gndr_cod AS sex) FROM demo_legacy
)
