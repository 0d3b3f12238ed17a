-- uses: raw_case_records
WITH links AS (
    SELECT DISTINCT standing, r.drug, upper(trim(indi_pt, ' ')) AS indication
    FROM raw_case_records r WHERE r.drug IS NOT NULL AND indication <> ''
)
SELECT drug, indication, count(*) AS cases, cases / any_value(total) AS share
FROM links JOIN (SELECT drug, count(DISTINCT standing) AS total FROM links GROUP BY ALL) USING (drug)
GROUP BY drug, indication
