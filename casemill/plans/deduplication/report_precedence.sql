-- uses: ranked_reports
SELECT DISTINCT caseid, dense_rank() OVER (PARTITION BY caseid ORDER BY standing) AS precedence,
       era, primaryid, isr, fda_dt, i_f_code, caseversion, event_dt, age, sex, reporter_country
FROM ranked_reports
