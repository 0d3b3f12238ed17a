-- uses: kept_cases, case_drugs, case_reactions
WITH profiles AS MATERIALIZED (
    SELECT caseid, sex, reporter_country, TRY_CAST(age AS BIGINT) AS years, event_date, drugs, reactions
    FROM kept_cases
    JOIN (SELECT standing, list(d.drug) AS drugs FROM case_drugs d GROUP BY ALL) USING (standing)
    JOIN (SELECT standing, list(reaction) AS reactions FROM case_reactions GROUP BY ALL) USING (standing)
    WHERE regexp_full_match(age, '[0-9]{1,9}')
)
SELECT * FROM (
    SELECT a.caseid AS caseid_a, b.caseid AS caseid_b, abs(a.event_date - b.event_date)::INTEGER AS days_apart,
           len(list_intersect(a.drugs, b.drugs)) / list_unique(a.drugs || b.drugs) AS drug_similarity,
           len(list_intersect(a.reactions, b.reactions)) / list_unique(a.reactions || b.reactions)
               AS reaction_similarity
    FROM profiles a JOIN profiles b USING (sex, reporter_country)
    WHERE a.caseid < b.caseid AND abs(a.years - b.years) <= 1 AND days_apart <= 7
)
WHERE drug_similarity >= 0.5 AND reaction_similarity >= 0.5
