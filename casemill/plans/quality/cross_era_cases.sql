-- uses: lookup_country
SELECT c.caseid, count(DISTINCT c.primaryid) AS current_reports, count(DISTINCT l.isr) AS legacy_reports,
       bool_or(c.event_dt = l.event_dt) AS event_dt_agrees, bool_or(c.age = l.age) AS age_agrees,
       bool_or(c.sex = l.gndr_cod) AS sex_agrees, bool_or(c.reporter_country = k.country_code) AS country_agrees
FROM demo c
JOIN demo_legacy l ON l.case_no = c.caseid
LEFT JOIN lookup_country k ON k.reporter_country = l.reporter_country
GROUP BY ALL
