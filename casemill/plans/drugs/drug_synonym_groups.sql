-- uses: report_drugs, drug_mentions
WITH RECURSIVE numbered AS (
    SELECT DISTINCT d.drug AS name, nullif(ltrim(regexp_extract(nda_num, '[0-9]+'), '0'), '') AS number
    FROM report_drugs d
), links AS (
    SELECT DISTINCT a.name, b.name AS other FROM numbered a JOIN numbered b USING (number)
), reached(name, origin) AS (
    SELECT name, name FROM drug_mentions
    UNION
    SELECT other, origin FROM reached JOIN links USING (name) WHERE origin < other
)
SELECT name, mentions, first_value(name) OVER (PARTITION BY label ORDER BY mentions DESC, name) AS preferred_name,
       count(*) OVER (PARTITION BY label) AS group_size
FROM drug_mentions JOIN (SELECT name, min(origin) AS label FROM reached GROUP BY ALL) USING (name)
