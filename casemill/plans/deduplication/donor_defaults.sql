-- uses: all_casedemo
WITH donors AS (
    SELECT * FROM all_casedemo WHERE (caseid || event_dt || age || sex || reporter_country) IS NOT NULL
)
SELECT 'event_dt' AS field_name, caseid, NULL::VARCHAR AS event_dt, age, sex, reporter_country,
       max(donors.event_dt) AS default_value
FROM donors GROUP BY ALL
UNION ALL SELECT 'age', caseid, event_dt, NULL, sex, reporter_country, max(age) FROM donors GROUP BY ALL
UNION ALL SELECT 'sex', caseid, event_dt, age, NULL, reporter_country, max(sex) FROM donors GROUP BY ALL
UNION ALL SELECT 'reporter_country', caseid, event_dt, age, sex, NULL, max(reporter_country) FROM donors GROUP BY ALL
