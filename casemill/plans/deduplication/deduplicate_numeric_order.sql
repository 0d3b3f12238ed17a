-- uses: ranked_reports, deduplicate_cases
WITH latest AS (
    SELECT *, if(regexp_full_match(primaryid, '[0-9]{1,18}'), TRY_CAST(primaryid AS BIGINT), NULL) AS number
    FROM ranked_reports
    QUALIFY row_number() OVER (PARTITION BY caseid ORDER BY number DESC NULLS LAST, standing) = 1
), kept AS (
    SELECT caseid, if(isr IS NULL, primaryid, NULL) AS primaryid, isr
    FROM latest
    QUALIFY NOT complete OR row_number() OVER (
        PARTITION BY complete, event_dt, age, sex, reporter_country, drugname_list, reac_pt_list
        ORDER BY number DESC NULLS LAST, standing
    ) = 1
)
SELECT *, true AS differs FROM (FROM kept EXCEPT FROM deduplicate_cases)
UNION ALL
SELECT *, false FROM (FROM kept INTERSECT FROM deduplicate_cases)
