-- uses: matched_cases, typed_reports, lookup_country
WITH member_rows AS (
    SELECT m.kept_caseid, r.caseid, r.era, report_id, receipt_date, event_date, age_years, weight_kg, r.sex,
           if(r.era = 'current', r.reporter_country, c.country_code) AS country,
           m.is_kept AND m.era = r.era AND report_id = if(m.era = 'current', m.primaryid, m.isr) AS is_kept
    FROM typed_reports r
    JOIN matched_cases m ON m.caseid = r.caseid
    LEFT JOIN lookup_country c ON r.era = 'legacy' AND c.reporter_country = r.reporter_country
), details(era, report_id, kind, name) AS (
    SELECT 'current', primaryid, 'drug', drugname FROM drug
    UNION ALL SELECT 'legacy', isr, 'drug', drugname FROM drug_legacy
    UNION ALL SELECT 'current', primaryid, 'reaction', pt FROM reac
    UNION ALL SELECT 'legacy', isr, 'reaction', pt FROM reac_legacy
    UNION ALL SELECT 'current', primaryid, 'outcome', outc_cod FROM outc
    UNION ALL SELECT 'legacy', isr, 'outcome', outc_cod FROM outc_legacy
), mentions AS (
    SELECT kept_caseid, kind, upper(trim(name, ' ')) AS term, coalesce(bool_or(is_kept), false) AS on_kept_report
    FROM member_rows JOIN details USING (era, report_id)
    WHERE trim(name, ' ') <> ''
    GROUP BY ALL
), pooled AS (
    SELECT kept_caseid,
           list(term ORDER BY term) FILTER (kind = 'drug') AS drugs,
           list(term ORDER BY term) FILTER (kind = 'reaction') AS reactions,
           list(term ORDER BY term) FILTER (kind = 'outcome') AS outcomes,
           list(term ORDER BY term) FILTER (kind = 'outcome' AND NOT on_kept_report) AS recovered_outcomes
    FROM mentions
    GROUP BY ALL
), facts AS (
    SELECT kept_caseid, count(DISTINCT caseid) AS member_cases, count(DISTINCT era || ' ' || report_id) AS reports,
           min(receipt_date) AS first_received, max(receipt_date) AS last_received,
           any_value(event_date ORDER BY receipt_date DESC NULLS LAST, event_date DESC) AS event_date,
           any_value(age_years ORDER BY receipt_date DESC NULLS LAST, age_years DESC) AS age_years,
           any_value(weight_kg ORDER BY receipt_date DESC NULLS LAST, weight_kg DESC) AS weight_kg,
           any_value(sex ORDER BY receipt_date DESC NULLS LAST, sex DESC) AS sex,
           any_value(country ORDER BY receipt_date DESC NULLS LAST, country DESC) AS reporter_country
    FROM member_rows
    GROUP BY ALL
)
SELECT kept_caseid AS caseid, facts.* EXCLUDE (kept_caseid),
       coalesce(drugs, []) AS drugs, coalesce(reactions, []) AS reactions, coalesce(outcomes, []) AS outcomes,
       coalesce(recovered_outcomes, []) AS recovered_outcomes
FROM facts LEFT JOIN pooled USING (kept_caseid)
