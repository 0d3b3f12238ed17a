WITH cells AS (
    SELECT 'demo' AS table_name, * FROM demo UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (release_qtr)))
    UNION ALL SELECT 'drug', * FROM drug UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (release_qtr)))
    UNION ALL SELECT 'reac', * FROM reac UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (release_qtr)))
    UNION ALL SELECT 'outc', * FROM outc UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (release_qtr)))
    UNION ALL SELECT 'demo_legacy', * FROM demo_legacy UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (release_qtr)))
    UNION ALL SELECT 'drug_legacy', * FROM drug_legacy UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (release_qtr)))
    UNION ALL SELECT 'reac_legacy', * FROM reac_legacy UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (release_qtr)))
    UNION ALL SELECT 'outc_legacy', * FROM outc_legacy UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (release_qtr)))
)
SELECT table_name, release_qtr, c AS column_name, sum(n)::BIGINT AS row_count, sum(n - filled)::BIGINT AS null_count,
       count(v) AS distinct_values, max(length(v))::INTEGER AS max_length,
       first(v ORDER BY filled DESC, v) AS top_value, max(filled) AS top_count
FROM (SELECT *, count(*) AS n, count(v) AS filled FROM cells GROUP BY ALL)
GROUP BY ALL
