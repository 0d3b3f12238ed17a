-- uses: matched_cases
SELECT caseid, complete, kept_caseid, group_size, is_kept FROM matched_cases
