-- uses: dated_reports
SELECT *, count(*) OVER (PARTITION BY caseid) AS rows_seen
FROM (
    SELECT caseid, era, if(era = 'legacy', caseid || '0', primaryid) AS primaryid, isr, fda_dt, i_f_code
    FROM dated_reports
)
QUALIFY row_number() OVER (
    PARTITION BY caseid
    ORDER BY primaryid DESC NULLS FIRST, era = 'current', fda_dt DESC NULLS FIRST, i_f_code NULLS LAST,
             isr DESC NULLS FIRST
) = 1
