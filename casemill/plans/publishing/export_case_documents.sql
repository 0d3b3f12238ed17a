-- uses: kept_cases, case_drugs, case_reactions, case_outcome_codes
SELECT caseid, era, if(regexp_matches(fda_dt, '^[0-9]{4}'), fda_dt[1:4], 'unknown') AS receipt_year,
       event_dt, age, sex, reporter_country,
       ARRAY(SELECT d.drug FROM case_drugs d WHERE d.standing = c.standing ORDER BY 1) AS drugs,
       ARRAY(SELECT d.drug FROM case_drugs d WHERE d.standing = c.standing AND is_suspect ORDER BY 1) AS suspect_drugs,
       ARRAY(SELECT reaction FROM case_reactions r WHERE r.standing = c.standing ORDER BY 1) AS reactions,
       codes AS outcomes
FROM kept_cases c JOIN case_outcome_codes USING (standing)
