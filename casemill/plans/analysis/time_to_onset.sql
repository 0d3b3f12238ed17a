-- uses: raw_case_records
SELECT drug, count(*) AS cases, count(*) FILTER (onset <= 30) AS within_30_days, median(onset) AS median_days
FROM (
    SELECT r.drug, event_date - min(started) AS onset
    FROM raw_case_records r WHERE r.drug IS NOT NULL GROUP BY standing, r.drug, event_date
)
WHERE onset >= 0
GROUP BY ALL
