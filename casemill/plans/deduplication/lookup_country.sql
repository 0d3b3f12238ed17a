SELECT DISTINCT s.reporter_country, c.country_code, s.reports
FROM (SELECT reporter_country, count(*) AS reports FROM demo_legacy GROUP BY ALL) s
LEFT JOIN country_code c ON upper(c.country_name) = upper(s.reporter_country)
