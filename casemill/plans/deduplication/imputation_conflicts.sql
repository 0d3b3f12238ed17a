-- uses: impute_demographics
WITH offers AS (
    SELECT r.*, CASE r.imputed_field_name WHEN 'event_dt' THEN d.event_dt WHEN 'age' THEN d.age WHEN 'sex' THEN d.sex
                                          ELSE d.reporter_country END AS offered
    FROM impute_demographics r
    JOIN impute_demographics d
        ON d.caseid = r.caseid AND d.imputed_field_name IS NULL
        AND (d.event_dt = r.event_dt OR r.imputed_field_name = 'event_dt')
        AND (d.age = r.age OR r.imputed_field_name = 'age')
        AND (d.sex = r.sex OR r.imputed_field_name = 'sex')
        AND (d.reporter_country = r.reporter_country OR r.imputed_field_name = 'reporter_country')
    WHERE r.imputed_field_name IS NOT NULL
)
SELECT DISTINCT era, if(era = 'current', primaryid, isr) AS report_id, caseid, imputed_field_name AS field_name,
       max(offered) AS filled_value, min(offered) AS least_value, count(DISTINCT offered) AS values_offered
FROM offers
GROUP BY era, primaryid, isr, caseid, imputed_field_name, event_dt, age, sex, reporter_country
HAVING values_offered > 1
