-- uses: dated_reports
SELECT *, sum(reports) OVER (PARTITION BY receipt_qtr ORDER BY release_qtr)
          / sum(reports) OVER (PARTITION BY receipt_qtr) AS cumulative_share
FROM (
    SELECT year(receipt) || 'Q' || quarter(receipt) AS receipt_qtr, release_qtr, count(*) AS reports
    FROM (
        SELECT min(receipt_date) AS receipt, min(release_qtr) AS release_qtr
        FROM dated_reports WHERE report_id IS NOT NULL GROUP BY era, report_id
    )
    WHERE receipt IS NOT NULL
    GROUP BY ALL
)
