SELECT DISTINCT * EXCLUDE (release_qtr) FROM (FROM outc UNION ALL BY NAME FROM outc_legacy)
