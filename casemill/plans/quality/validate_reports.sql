-- uses: dated_reports
SELECT * FROM (
    SELECT era, report_id, caseid, release_qtr, unnest([
        if(report_id IS NULL, 'no_report_id', NULL),
        if(caseid IS NULL, 'no_case_id', NULL),
        if(primaryid <> caseid || caseversion, 'id_mismatch', NULL),
        if(event_dt IS NOT NULL AND event_date IS NULL
           AND NOT regexp_full_match(event_dt, '(19|20)[0-9]{2}(0[1-9]|1[0-2])?'), 'bad_event_date', NULL),
        if(event_date > receipt_date, 'event_after_receipt', NULL),
        if(NOT regexp_full_match(age, '[0-9]+(\.[0-9]+)?'), 'bad_age', NULL),
        if(if(era = 'current', reporter_country NOT IN (SELECT country_code FROM country_code),
              upper(reporter_country) NOT IN (SELECT upper(country_name) FROM country_code))
           AND reporter_country IS NOT NULL, 'unknown_country', NULL)
    ]) AS rule
    FROM dated_reports
)
WHERE rule IS NOT NULL
