-- uses: impute_demographics
-- Every imputed report with its standing among all reports. The lower standing wins.
SELECT * EXCLUDE (imputed_field_name),
       (caseid || event_dt || age || sex || reporter_country || drugname_list || reac_pt_list) IS NOT NULL AS complete,
       dense_rank() OVER (
           ORDER BY primaryid DESC NULLS FIRST, era = 'current', fda_dt DESC NULLS FIRST, i_f_code NULLS LAST,
                    isr DESC NULLS FIRST, caseid DESC NULLS FIRST, caseversion DESC NULLS FIRST,
                    event_dt DESC NULLS FIRST, age DESC NULLS FIRST, sex DESC NULLS FIRST,
                    reporter_country DESC NULLS FIRST
       ) AS standing
FROM impute_demographics
