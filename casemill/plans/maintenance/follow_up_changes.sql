-- uses: report_drugs, report_reactions
WITH reports AS (
    SELECT caseid, TRY_CAST(caseversion AS INTEGER) AS version, primaryid AS report_id, 'current' AS era
    FROM demo WHERE caseid IS NOT NULL AND primaryid IS NOT NULL AND regexp_full_match(caseversion, '[0-9]{1,9}')
), names AS (
    SELECT caseid, version, 'drug' AS kind, d.drug AS name FROM reports JOIN report_drugs d USING (era, report_id)
    UNION SELECT caseid, version, 'reaction', reaction FROM reports JOIN report_reactions USING (era, report_id)
), steps AS (
    SELECT caseid, r.version, max(p.version) AS previous_version
    FROM reports r JOIN reports p USING (caseid) WHERE p.version < r.version GROUP BY ALL
), later AS (
    SELECT s.*, kind, name FROM steps s JOIN names n ON n.caseid = s.caseid AND n.version = s.version
), earlier AS (
    SELECT s.*, kind, name FROM steps s JOIN names n ON n.caseid = s.caseid AND n.version = s.previous_version
)
SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
