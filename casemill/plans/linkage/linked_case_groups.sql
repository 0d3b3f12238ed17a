-- uses: dated_reports
WITH RECURSIVE numbers AS (
    SELECT caseid, [upper(trim(mfr_sndr, ' ')), upper(trim(mfr_num, ' '))] AS number
    FROM dated_reports WHERE trim(mfr_sndr, ' ') <> '' AND trim(mfr_num, ' ') <> ''
    UNION SELECT caseid, [upper(trim(auth_num, ' '))] FROM dated_reports WHERE trim(auth_num, ' ') <> ''
), links AS (
    SELECT DISTINCT a.caseid, b.caseid AS other FROM numbers a JOIN numbers b USING (number) WHERE a.caseid <> b.caseid
), reached(caseid, origin) AS (
    SELECT DISTINCT caseid, caseid FROM dated_reports WHERE caseid IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (caseid) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT caseid, min(origin) AS group_id FROM reached GROUP BY ALL)
