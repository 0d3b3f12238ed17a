-- uses: kept_cases
SELECT caseid, primaryid, isr, concat_ws(',',
           if(caseid IS NULL, 'caseid', NULL), if(event_dt IS NULL, 'event_dt', NULL), if(age IS NULL, 'age', NULL),
           if(sex IS NULL, 'sex', NULL), if(reporter_country IS NULL, 'reporter_country', NULL),
           if(drugname_list IS NULL, 'drugname_list', NULL), if(reac_pt_list IS NULL, 'reac_pt_list', NULL)
       ) AS missing_fields
FROM kept_cases
WHERE NOT complete
