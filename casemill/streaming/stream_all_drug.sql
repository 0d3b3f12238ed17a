-- uses: all_drug
SELECT * FROM all_drug
