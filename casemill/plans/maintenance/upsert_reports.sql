-- uses: normalized_records
WITH winners AS (
    SELECT v FROM normalized_records
    WHERE table_name = 'demo' AND v[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY upper(file_name) DESC, file_name DESC, line_no DESC) = 1
)
SELECT * EXCLUDE (release_qtr), 'kept' AS action FROM demo ANTI JOIN winners ON primaryid = v[1]
UNION ALL
SELECT v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10], v[11], v[12], v[13], v[14], v[15],
       v[16], v[17], v[18], v[19], v[20], v[21], v[22], v[23], v[24], v[25],
       if(v[1] IN (SELECT primaryid FROM demo), 'updated', 'inserted')
FROM winners
