-- uses: normalized_records
WITH delivered AS (
    SELECT v, file_name FROM normalized_records
    WHERE table_name = 'drug' AND v[1] IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY v[1] ORDER BY upper(file_name) DESC, file_name DESC) = 1
)
SELECT * EXCLUDE (release_qtr), NULL::VARCHAR AS source_file FROM drug ANTI JOIN delivered ON primaryid = v[1]
UNION ALL
SELECT v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10], v[11], v[12], v[13], v[14], v[15],
       v[16], v[17], v[18], v[19], v[20], file_name
FROM delivered
