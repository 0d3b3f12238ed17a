-- uses: report_drugs, report_reactions
SELECT d.drug, reaction, count(*) AS reports
FROM (SELECT DISTINCT era, report_id, drug FROM report_drugs) d JOIN report_reactions USING (era, report_id)
GROUP BY d.drug, reaction
QUALIFY reports * 10000 >= sum(reports) OVER ()
