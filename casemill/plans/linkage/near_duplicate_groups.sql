-- uses: kept_cases, near_duplicate_pairs
WITH RECURSIVE links(caseid, other) AS (
    SELECT caseid_a, caseid_b FROM near_duplicate_pairs UNION ALL SELECT caseid_b, caseid_a FROM near_duplicate_pairs
), reached(caseid, origin, standing) AS (
    SELECT caseid, caseid, standing FROM kept_cases
    UNION
    SELECT other, origin, standing FROM reached JOIN links USING (caseid)
)
SELECT *, count(*) OVER (PARTITION BY kept_caseid) AS group_size
FROM (SELECT caseid, first(origin ORDER BY standing) AS kept_caseid FROM reached GROUP BY ALL)
