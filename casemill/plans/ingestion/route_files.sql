SELECT era, file_name, lower(file_name[1:4]) AS prefix, upper(regexp_replace(file_name, '\.[^.]*$', '')) AS base_name,
       CASE WHEN era IN ('current', 'legacy') AND prefix IN ('demo', 'drug', 'indi', 'outc', 'reac', 'rpsr', 'ther')
                THEN 'routed'
            WHEN era = 'legacy' AND prefix = 'stat' THEN 'skipped'
            ELSE 'unrouted' END AS status,
       if(status = 'routed', prefix || if(era = 'legacy', '_legacy', ''), NULL) AS table_name,
       line_count
FROM (SELECT era, file_name, count(*) AS line_count FROM release_lines GROUP BY ALL)
