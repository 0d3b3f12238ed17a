-- uses: kept_cases, case_drugs, case_reactions
WITH features AS (
    SELECT caseid, kind, feature, count(*) OVER (PARTITION BY caseid) AS size
    FROM (
        SELECT standing, 'drug' AS kind, d.drug AS feature FROM case_drugs d
        UNION ALL SELECT standing, 'reaction', reaction FROM case_reactions
        UNION ALL SELECT standing, kind, feature FROM kept_cases
            UNPIVOT (feature FOR kind IN (event_dt, age, sex, reporter_country))
    )
    JOIN kept_cases USING (standing)
    QUALIFY size >= 8
)
SELECT a.caseid AS caseid_a, b.caseid AS caseid_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM features a JOIN features b USING (kind, feature)
WHERE a.caseid < b.caseid
GROUP BY a.caseid, b.caseid, a.size, b.size
HAVING similarity >= 0.8
