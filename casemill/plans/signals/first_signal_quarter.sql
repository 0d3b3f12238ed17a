-- uses: case_pairs
WITH pairs AS (
    SELECT drug, reaction, qtr, sum(count(*)) OVER (PARTITION BY drug, reaction ORDER BY qtr)::BIGINT AS a
    FROM case_pairs WHERE qtr IS NOT NULL GROUP BY drug, reaction, qtr
), drugs AS (
    SELECT drug, qtr, sum(count(DISTINCT standing)) OVER (PARTITION BY drug ORDER BY qtr)::BIGINT AS with_drug
    FROM case_pairs WHERE qtr IS NOT NULL GROUP BY drug, qtr
), reactions AS (
    SELECT reaction, qtr,
           sum(count(DISTINCT standing)) OVER (PARTITION BY reaction ORDER BY qtr)::BIGINT AS with_reaction
    FROM case_pairs WHERE qtr IS NOT NULL GROUP BY reaction, qtr
), totals AS (
    SELECT qtr, sum(count(DISTINCT standing)) OVER (ORDER BY qtr)::BIGINT AS n
    FROM case_pairs WHERE qtr IS NOT NULL GROUP BY qtr
)
SELECT drug, reaction, qtr AS signal_qtr, a, with_drug - a AS b, with_reaction - a AS c, n - a - b - c AS d
FROM pairs JOIN drugs USING (drug, qtr) JOIN reactions USING (reaction, qtr) JOIN totals USING (qtr)
WHERE a >= 3 AND c > 0 AND a * (c + d) >= 2 * c * (a + b)
QUALIFY qtr = min(qtr) OVER (PARTITION BY drug, reaction)
