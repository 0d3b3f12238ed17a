-- uses: case_drugs
-- Grows each frequent set by one later drug at a time, keeping the cases that contain it.
WITH RECURSIVE sets(drugs, members) AS (
    SELECT []::VARCHAR[], list(DISTINCT standing) FROM case_drugs
    UNION ALL
    SELECT list_append(drugs, d.drug), list(standing)
    FROM (SELECT drugs, unnest(members) AS standing FROM sets) JOIN case_drugs d USING (standing)
    WHERE d.drug > coalesce(drugs[-1], '')
    GROUP BY drugs, d.drug
    HAVING count(*) >= 10 AND count(*) * 1000 >= (SELECT count(DISTINCT standing) FROM case_drugs)
)
SELECT drugs, len(drugs)::INTEGER AS set_size, len(members) AS cases FROM sets WHERE len(drugs) > 1
