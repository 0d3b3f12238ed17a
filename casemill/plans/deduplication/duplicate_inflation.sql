-- uses: matched_cases, report_drugs
SELECT d.drug, count(DISTINCT (d.era, d.report_id)) AS reports, count(c.era) AS cases,
       count(*) FILTER (c.is_kept) AS unique_cases, reports / nullif(unique_cases, 0) AS inflation
FROM (SELECT DISTINCT era, report_id, drug FROM report_drugs) d
JOIN (SELECT 'current' AS era, primaryid AS report_id FROM demo UNION SELECT 'legacy', isr FROM demo_legacy) r
    ON r.era = d.era AND r.report_id = d.report_id
LEFT JOIN matched_cases c ON c.era = d.era AND if(c.era = 'current', c.primaryid, c.isr) = d.report_id
GROUP BY d.drug
