-- uses: dated_reports
SELECT era, date_trunc('month', receipt_date)::DATE AS month_start, rept_cod, count(DISTINCT report_id) AS reports,
       count(DISTINCT report_id) FILTER (i_f_code = 'F') AS follow_ups
FROM dated_reports
WHERE report_id IS NOT NULL AND receipt_date IS NOT NULL
GROUP BY ALL
