-- uses: deduplicate_cases
SELECT caseid, primaryid, isr, pt, count(*) AS mentions
FROM (
    SELECT c.*, pt FROM deduplicate_cases c JOIN reac r ON r.primaryid = c.primaryid
    UNION ALL SELECT c.*, pt FROM deduplicate_cases c JOIN reac_legacy r ON r.isr = c.isr
)
WHERE pt IS NOT NULL
GROUP BY ALL
