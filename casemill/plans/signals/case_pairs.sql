-- uses: kept_cases, case_drugs, case_reactions
-- Every drug and reaction of every unique case that has both.
SELECT standing, d.drug, reaction, is_primary, [sex, fda_dt[1:4]] AS stratum,
       year(receipt_date) || 'Q' || quarter(receipt_date) AS qtr
FROM kept_cases JOIN case_drugs d USING (standing) JOIN case_reactions USING (standing)
