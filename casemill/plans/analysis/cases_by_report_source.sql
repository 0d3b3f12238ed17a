-- uses: raw_cases, raw_case_records
SELECT source, reporter_country, count(*) AS cases, count(*) FILTER (sources = 1) AS sole_source_cases
FROM (
    SELECT source, reporter_country, count(*) OVER (PARTITION BY standing) AS sources
    FROM raw_cases
    LEFT JOIN (SELECT DISTINCT standing, upper(trim(rpsr_cod, ' ')) AS source FROM raw_case_records WHERE source <> '')
        USING (standing)
)
GROUP BY ALL
