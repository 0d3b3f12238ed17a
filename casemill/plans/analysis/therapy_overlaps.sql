-- uses: raw_case_records
WITH taken AS (
    SELECT DISTINCT standing, caseid, r.drug, unnest(generate_series(started, ended, INTERVAL 1 DAY))::DATE AS taken_on
    FROM raw_case_records r
    WHERE started <= ended
)
SELECT a.caseid, a.drug AS drug_a, b.drug AS drug_b, count(*) AS overlap_days,
       min(taken_on) AS first_day, max(taken_on) AS last_day
FROM taken a JOIN taken b USING (standing, taken_on)
WHERE a.drug < b.drug
GROUP BY ALL
