WITH cells AS (
    SELECT 'current' AS era, primaryid AS report_id, c, v
    FROM demo UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (primaryid, release_qtr)))
    UNION
    SELECT 'legacy', isr, c, v FROM demo_legacy UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (isr, release_qtr)))
), disagreements AS (
    SELECT era, report_id, string_agg(c, ',' ORDER BY ordinal_position) AS differing_columns
    FROM (SELECT era, report_id, c FROM cells GROUP BY ALL HAVING count(*) > 1)
    JOIN information_schema.columns ON column_name = c AND table_name = if(era = 'current', 'demo', 'demo_legacy')
    GROUP BY ALL
)
SELECT era, report_id, count(*) AS copies, count(DISTINCT content) AS variants, differing_columns,
       min(release_qtr) AS first_release, max(release_qtr) AS last_release
FROM (
    SELECT 'current' AS era, primaryid AS report_id, release_qtr, [*COLUMNS(* EXCLUDE (release_qtr))] AS content
    FROM demo
    UNION ALL SELECT 'legacy', isr, release_qtr, [*COLUMNS(* EXCLUDE (release_qtr))] FROM demo_legacy
)
LEFT JOIN disagreements USING (era, report_id)
WHERE report_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
