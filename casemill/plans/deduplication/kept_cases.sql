-- uses: matched_cases
-- The unique cases, with the era and id under which their detail rows are found.
SELECT * REPLACE (if(isr IS NULL, primaryid, NULL) AS primaryid),
       if(isr IS NULL, 'current', 'legacy') AS detail_era, coalesce(isr, primaryid) AS detail_id,
       if(regexp_full_match(fda_dt, '(19|20)[0-9]{6}'), try_strptime(fda_dt, '%Y%m%d')::DATE, NULL) AS receipt_date,
       if(regexp_full_match(event_dt, '(19|20)[0-9]{6}'), try_strptime(event_dt, '%Y%m%d')::DATE, NULL) AS event_date
FROM matched_cases
WHERE is_kept
