-- uses: matched_cases
SELECT * EXCLUDE (complete, standing, kept_caseid, group_size, is_kept) FROM matched_cases
