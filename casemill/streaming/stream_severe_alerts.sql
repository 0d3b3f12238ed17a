SELECT DISTINCT primaryid, upper(trim(drugname, ' ')) AS drug, upper(trim(outc_cod, ' ')) AS outcome
FROM drug JOIN outc USING (primaryid)
WHERE role_cod IN ('PS', 'SS') AND trim(drugname, ' ') <> '' AND outcome IN ('DE', 'LT')
