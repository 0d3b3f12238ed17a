-- uses: deduplicate_cases
SELECT * FROM deduplicate_cases
