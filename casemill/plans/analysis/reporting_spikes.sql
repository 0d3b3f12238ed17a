-- uses: kept_cases, case_drugs
WITH monthly AS (
    SELECT d.drug, date_trunc('month', receipt_date)::DATE AS month_start, count(*) AS cases
    FROM kept_cases JOIN case_drugs d USING (standing)
    WHERE receipt_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, coalesce(sum(p.cases), 0)::BIGINT AS prior_cases,
       m.cases >= 5 AND prior_cases > 0 AND 4 * m.cases > prior_cases AS is_spike
FROM monthly m
LEFT JOIN monthly p ON p.drug = m.drug AND date_diff('month', p.month_start, m.month_start) BETWEEN 1 AND 12
GROUP BY m.drug, m.month_start, m.cases
