-- uses: dated_reports
-- The report rows of both eras with their dates, ages and weights as numbers.
WITH trimmed AS (
    SELECT era, report_id, caseid, sex, reporter_country,
           trim(COLUMNS('^(event_dt|fda_dt|age|age_cod|wt|wt_cod)$'), ' ')
    FROM dated_reports
)
SELECT era, report_id, caseid, sex, reporter_country,
       if(regexp_full_match(event_dt, '(19|20)([0-9]{2}){1,3}'),
          try_strptime((event_dt || '0101')[1:8], '%Y%m%d')::DATE, NULL) AS event_date,
       if(event_date IS NULL, NULL, ['year', 'month', 'day'][length(event_dt) // 2 - 1]) AS event_precision,
       if(regexp_full_match(fda_dt, '(19|20)[0-9]{6}'), try_strptime(fda_dt, '%Y%m%d')::DATE, NULL) AS receipt_date,
       if(regexp_full_match(age, '[0-9]+(\.[0-9]+)?'), TRY_CAST(age AS DOUBLE), NULL) * CASE upper(age_cod)
           WHEN 'DEC' THEN 10 WHEN 'YR' THEN 1 WHEN 'MON' THEN 1 / 12
           WHEN 'WK' THEN 7 / 365.25e0 WHEN 'DY' THEN 1 / 365.25e0 WHEN 'HR' THEN 1 / 8766 END AS age_years,
       if(regexp_full_match(wt, '[0-9]+(\.[0-9]+)?'), TRY_CAST(wt AS DOUBLE), NULL) * CASE upper(wt_cod)
           WHEN 'KG' THEN 1 WHEN 'LBS' THEN 0.45359237 WHEN 'GMS' THEN 0.001 END AS weight_kg
FROM trimmed
