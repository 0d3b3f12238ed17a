-- uses: all_drug, deduplicate_cases
SELECT * FROM all_drug
WHERE primaryid IN (SELECT primaryid FROM deduplicate_cases) OR isr IN (SELECT isr FROM deduplicate_cases)
