-- uses: all_casedemo, donor_defaults
SELECT r.* REPLACE (
           coalesce(r.event_dt, d.default_value) AS event_dt,
           coalesce(r.age, d.default_value) AS age,
           coalesce(r.sex, d.default_value) AS sex,
           coalesce(r.reporter_country, d.default_value) AS reporter_country
       ),
       d.field_name AS imputed_field_name
FROM all_casedemo r
LEFT JOIN donor_defaults d
    ON d.caseid = r.caseid
    AND d.event_dt IS NOT DISTINCT FROM r.event_dt
    AND d.age IS NOT DISTINCT FROM r.age
    AND d.sex IS NOT DISTINCT FROM r.sex
    AND d.reporter_country IS NOT DISTINCT FROM r.reporter_country
