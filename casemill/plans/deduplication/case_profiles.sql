-- uses: matched_cases, case_drugs, case_reactions, case_outcome_codes
SELECT era, caseid, isr, caseversion, i_f_code, event_dt, age, sex, reporter_country, primaryid, fda_dt,
       ARRAY(SELECT d.drug FROM case_drugs d WHERE d.standing = c.standing ORDER BY 1) AS drugs,
       ARRAY(SELECT d.drug FROM case_drugs d WHERE d.standing = c.standing AND is_suspect ORDER BY 1) AS suspect_drugs,
       ARRAY(SELECT d.drug FROM case_drugs d WHERE d.standing = c.standing AND is_primary ORDER BY 1)
           AS primary_suspects,
       ARRAY(SELECT reaction FROM case_reactions r WHERE r.standing = c.standing ORDER BY 1) AS reactions,
       codes AS outcomes
FROM matched_cases c JOIN case_outcome_codes USING (standing)
