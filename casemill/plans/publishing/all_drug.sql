SELECT DISTINCT * EXCLUDE (release_qtr) FROM (FROM drug UNION ALL BY NAME FROM drug_legacy)
