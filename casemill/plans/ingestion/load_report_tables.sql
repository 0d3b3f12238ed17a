-- uses: normalized_records, table_columns
SELECT table_name, column_name, count(line_no) AS row_count, count(v[schema_position]) AS non_null,
       count(DISTINCT v[schema_position]) AS distinct_values,
       coalesce(sum(length(v[schema_position])), 0)::BIGINT AS total_length
FROM table_columns LEFT JOIN normalized_records USING (table_name)
GROUP BY ALL
