-- uses: report_drugs
-- Each cleaned drug name with its number of rows.
SELECT d.drug AS name, count(*) AS mentions FROM report_drugs d GROUP BY ALL
