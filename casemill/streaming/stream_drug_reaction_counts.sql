-- uses: report_drugs, report_reactions
SELECT d.drug, reaction, count(DISTINCT caseid) AS cases
FROM (SELECT caseid, 'current' AS era, max(primaryid) AS report_id FROM demo WHERE caseid IS NOT NULL GROUP BY caseid)
JOIN report_drugs d USING (era, report_id)
JOIN report_reactions USING (era, report_id)
GROUP BY ALL
