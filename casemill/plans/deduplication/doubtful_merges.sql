-- uses: matched_cases, dated_reports, lookup_country, donor_defaults
WITH as_reported AS (
    SELECT r.* REPLACE (
               if(era = 'legacy', country_code, r.reporter_country) AS reporter_country,
               if(era = 'legacy', caseid || '0', primaryid) AS primaryid,
               if(era = 'legacy', '0', caseversion) AS caseversion
           )
    FROM dated_reports r LEFT JOIN lookup_country c ON era = 'legacy' AND c.reporter_country = r.reporter_country
), filled AS (
    SELECT [era, r.caseid, primaryid, isr, caseversion, i_f_code, fda_dt,
            coalesce(r.event_dt, default_value), coalesce(r.age, default_value), coalesce(r.sex, default_value),
            coalesce(r.reporter_country, default_value)] AS report,
           field_name, nullif(upper(trim(age_cod, ' ')), '') AS age_unit
    FROM as_reported r
    LEFT JOIN donor_defaults d ON [d.caseid, d.event_dt, d.age, d.sex, d.reporter_country]
        IS NOT DISTINCT FROM [r.caseid, r.event_dt, r.age, r.sex, r.reporter_country]
), facts AS (
    SELECT caseid, field_name AS imputed_field, age_unit, kept_caseid
    FROM matched_cases
    JOIN filled ON report IS NOT DISTINCT FROM
        [era, caseid, primaryid, isr, caseversion, i_f_code, fda_dt, event_dt, age, sex, reporter_country]
    QUALIFY row_number() OVER (PARTITION BY caseid ORDER BY field_name NULLS FIRST, age_unit DESC NULLS LAST) = 1
)
SELECT m.*, k.imputed_field AS kept_imputed_field, k.age_unit AS kept_age_unit
FROM facts m JOIN facts k ON k.caseid = m.kept_caseid AND k.caseid <> m.caseid
WHERE m.imputed_field IS NOT NULL OR k.imputed_field IS NOT NULL OR m.age_unit <> k.age_unit
