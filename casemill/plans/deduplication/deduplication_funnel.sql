-- uses: impute_demographics, matched_cases
SELECT *
FROM (SELECT 'current' AS era, count(*) AS loaded FROM demo UNION ALL SELECT 'legacy', count(*) FROM demo_legacy) e,
LATERAL (
    SELECT count(*) AS harmonized,
           count(*) FILTER (imputed_field_name = 'event_dt') AS imputed_event_dt,
           count(*) FILTER (imputed_field_name = 'age') AS imputed_age,
           count(*) FILTER (imputed_field_name = 'sex') AS imputed_sex,
           count(*) FILTER (imputed_field_name = 'reporter_country') AS imputed_country
    FROM impute_demographics i WHERE i.era = e.era
),
LATERAL (
    SELECT count(*) AS latest, count(*) FILTER (m.complete) AS complete, count(*) FILTER (is_kept) AS kept
    FROM matched_cases m WHERE m.era = e.era
)
