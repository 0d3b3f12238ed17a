-- uses: kept_cases, report_reactions
-- The distinct reactions of each unique case.
SELECT standing, reaction
FROM kept_cases c JOIN report_reactions r ON r.era = c.detail_era AND r.report_id = c.detail_id
