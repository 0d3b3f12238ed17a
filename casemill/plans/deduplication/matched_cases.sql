-- uses: ranked_reports
-- The top report of every case, with the case that stands for it.
SELECT *,
       if(complete, first_value(caseid) OVER (alike ORDER BY standing), caseid) AS kept_caseid,
       if(complete, count(*) OVER alike, 1) AS group_size,
       NOT complete OR standing = min(standing) OVER alike AS is_kept
FROM (SELECT DISTINCT * FROM ranked_reports QUALIFY standing = min(standing) OVER (PARTITION BY caseid))
WINDOW alike AS (PARTITION BY complete, event_dt, age, sex, reporter_country, drugname_list, reac_pt_list)
