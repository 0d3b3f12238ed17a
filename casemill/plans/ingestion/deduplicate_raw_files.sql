-- uses: raw_cases
SELECT caseid, primaryid, isr, event_dt, age, sex, reporter_country, drugname_list, reac_pt_list FROM raw_cases
