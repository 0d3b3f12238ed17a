-- uses: matched_cases, deduplicate_cases
SELECT r.*,
       CASE WHEN r.era <> c.era OR r.report_id IS DISTINCT FROM if(c.era = 'current', c.primaryid, c.isr)
                THEN 'superseded'
            WHEN c.is_kept THEN 'kept'
            ELSE 'merged' END AS fate,
       c.kept_caseid, k.primaryid AS kept_primaryid, k.isr AS kept_isr
FROM (
    SELECT 'current' AS era, primaryid AS report_id, caseid FROM demo
    UNION SELECT 'legacy', isr, case_no FROM demo_legacy
) r
JOIN matched_cases c ON c.caseid IS NOT DISTINCT FROM r.caseid
JOIN deduplicate_cases k ON k.caseid IS NOT DISTINCT FROM c.kept_caseid
