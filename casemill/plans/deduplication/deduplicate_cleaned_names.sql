-- uses: matched_cases, report_drugs, report_reactions
WITH cases AS (
    SELECT c.*, d.drugs, r.reactions,
           (caseid || event_dt || age || sex || reporter_country || drugs[1] || reactions[1]) IS NOT NULL AS whole
    FROM matched_cases c
    LEFT JOIN (SELECT era, report_id, list_sort(list(DISTINCT drug)) AS drugs FROM report_drugs GROUP BY ALL) d
        ON d.era = c.era AND d.report_id = if(c.era = 'current', c.primaryid, c.isr)
    LEFT JOIN (SELECT era, report_id, list_sort(list(reaction)) AS reactions FROM report_reactions GROUP BY ALL) r
        ON r.era = c.era AND r.report_id = if(c.era = 'current', c.primaryid, c.isr)
)
SELECT caseid, if(isr IS NULL, primaryid, NULL) AS primaryid, isr, if(whole, count(*) OVER alike - 1, 0) AS merged_cases
FROM cases
WINDOW alike AS (PARTITION BY whole, event_dt, age, sex, reporter_country, drugs, reactions)
QUALIFY NOT whole OR standing = min(standing) OVER alike
