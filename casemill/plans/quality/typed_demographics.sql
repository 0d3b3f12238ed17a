-- uses: typed_reports
SELECT * EXCLUDE (caseid, sex, reporter_country) FROM typed_reports
