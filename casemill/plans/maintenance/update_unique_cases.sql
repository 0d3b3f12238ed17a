-- uses: file_rows, deduplicate_cases, dated_reports
WITH new_rows AS (
    SELECT * EXCLUDE (era) FROM file_rows
), afterwards AS (
    WITH demo AS (FROM main.demo UNION ALL BY NAME FROM new_rows WHERE table_name = 'demo'),
         drug AS (FROM main.drug UNION ALL BY NAME FROM new_rows WHERE table_name = 'drug'),
         reac AS (FROM main.reac UNION ALL BY NAME FROM new_rows WHERE table_name = 'reac'),
         demo_legacy AS (FROM main.demo_legacy UNION ALL BY NAME FROM new_rows WHERE table_name = 'demo_legacy'),
         drug_legacy AS (FROM main.drug_legacy UNION ALL BY NAME FROM new_rows WHERE table_name = 'drug_legacy'),
         reac_legacy AS (FROM main.reac_legacy UNION ALL BY NAME FROM new_rows WHERE table_name = 'reac_legacy')
    SELECT *, true AS present FROM ({{deduplicate_cases}})
), changes AS (
    SELECT coalesce(o.caseid, n.caseid) AS caseid, o.present AS was, n.present AS stays,
           o.primaryid AS old_primaryid, o.isr AS old_isr, n.primaryid AS new_primaryid, n.isr AS new_isr
    FROM (SELECT *, true AS present FROM deduplicate_cases) o
    FULL JOIN afterwards n ON o.caseid IS NOT DISTINCT FROM n.caseid
    WHERE (o.present, o.primaryid, o.isr) IS DISTINCT FROM (n.present, n.primaryid, n.isr)
)
SELECT caseid,
       CASE WHEN was AND stays THEN 'replaced'
            WHEN was THEN 'merged'
            WHEN EXISTS (FROM dated_reports r WHERE r.caseid IS NOT DISTINCT FROM c.caseid) THEN 'revived'
            ELSE 'added' END AS change_type,
       old_primaryid, old_isr, new_primaryid, new_isr
FROM changes c
