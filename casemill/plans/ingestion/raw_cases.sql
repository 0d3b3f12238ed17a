-- uses: file_rows
-- The unique cases when the release files take the place of the loaded tables.
WITH demo AS (FROM file_rows WHERE table_name = 'demo'),
     drug AS (SELECT primaryid, drugname FROM file_rows WHERE table_name = 'drug'),
     reac AS (SELECT primaryid, pt FROM file_rows WHERE table_name = 'reac'),
     demo_legacy AS (FROM file_rows WHERE table_name = 'demo_legacy'),
     drug_legacy AS (SELECT isr, drugname FROM file_rows WHERE table_name = 'drug_legacy'),
     reac_legacy AS (SELECT isr, pt FROM file_rows WHERE table_name = 'reac_legacy')
SELECT * FROM ({{kept_cases}})
