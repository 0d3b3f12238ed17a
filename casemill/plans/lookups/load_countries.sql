SELECT f[1] AS country_name, f[2] AS country_code, file_name = 'country_aliases.csv' AS is_alias,
       count(f[1]) OVER (PARTITION BY upper(f[1])) > 1 AS name_clash
FROM (
    SELECT file_name, [
        nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM lookup_lines
    WHERE file_name IN ('countries.csv', 'country_aliases.csv') AND line_no > 1
)
WHERE len(f) = 2
