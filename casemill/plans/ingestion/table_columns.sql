-- The columns of the fourteen report tables. Those that exist as input tables are taken from the catalog.
SELECT table_name, column_name, ordinal_position::INTEGER AS schema_position
FROM information_schema.columns
WHERE table_name[1:4] IN ('demo', 'drug', 'reac', 'outc') AND column_name <> 'release_qtr'
UNION ALL
SELECT table_name, unnest(names), generate_subscripts(names, 1)::INTEGER
FROM (VALUES
    ('indi', ['primaryid', 'caseid', 'indi_drug_seq', 'indi_pt']),
    ('rpsr', ['primaryid', 'caseid', 'rpsr_cod']),
    ('ther', ['primaryid', 'caseid', 'dsg_drug_seq', 'start_dt', 'end_dt', 'dur', 'dur_cod']),
    ('indi_legacy', ['isr', 'drug_seq', 'indi_pt']),
    ('rpsr_legacy', ['isr', 'rpsr_cod']),
    ('ther_legacy', ['isr', 'drug_seq', 'start_dt', 'end_dt', 'dur', 'dur_cod'])
) t(table_name, names)
