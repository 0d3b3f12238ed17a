-- uses: matched_cases
SELECT caseid, if(isr IS NULL, primaryid, NULL) AS primaryid, isr FROM matched_cases WHERE is_kept
