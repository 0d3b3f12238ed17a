-- uses: dated_reports
SELECT sender, year(receipt_date)::INTEGER AS receipt_year, count(*) AS reports,
       count(*) FILTER (delay > 15) AS late_reports, quantile_cont(delay, 0.5) AS median_days,
       quantile_cont(delay, 0.9) AS p90_days, max(delay)::INTEGER AS max_days
FROM (
    SELECT DISTINCT era, report_id, upper(trim(mfr_sndr, ' ')) AS sender, receipt_date,
           receipt_date - sender_date AS delay
    FROM dated_reports WHERE rept_cod = 'EXP'
)
WHERE report_id IS NOT NULL AND sender <> '' AND delay >= 0
GROUP BY ALL
