-- uses: kept_cases, case_outcome_codes
SELECT caseid,
       list_contains(codes, 'DE') AS death, list_contains(codes, 'LT') AS life_threatening,
       list_contains(codes, 'HO') AS hospitalized, list_contains(codes, 'DS') AS disabled,
       list_contains(codes, 'CA') AS congenital, list_contains(codes, 'RI') AS intervention,
       list_contains(codes, 'OT') AS other_serious,
       [code FOR code IN ['DE', 'LT', 'HO', 'DS', 'CA', 'RI', 'OT'] IF list_contains(codes, code)][1] AS worst_outcome
FROM kept_cases JOIN case_outcome_codes USING (standing)
