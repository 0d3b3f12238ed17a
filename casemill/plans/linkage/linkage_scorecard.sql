-- uses: linked_case_groups, duplicate_case_map, near_duplicate_groups
WITH methods(method) AS (VALUES ('exact'), ('near')),
cases AS (
    SELECT unnest(['exact', 'near']) AS method, unnest([e.kept_caseid, n.kept_caseid]) AS merged, group_id AS linked
    FROM linked_case_groups l
    JOIN duplicate_case_map e ON e.caseid = l.caseid
    JOIN near_duplicate_groups n ON n.caseid = e.kept_caseid
), company AS (
    SELECT method, merged,
           count(*) OVER (PARTITION BY method, merged) AS in_merged,
           count(*) OVER (PARTITION BY method, linked) AS in_linked,
           count(*) OVER (PARTITION BY method, merged, linked) AS in_both
    FROM cases
)
SELECT method, count(merged) AS cases, count(DISTINCT merged) AS case_groups,
       coalesce(sum(in_merged - 1) // 2, 0)::BIGINT AS merged_pairs,
       coalesce(sum(in_linked - 1) // 2, 0)::BIGINT AS linked_pairs,
       coalesce(sum(in_both - 1) // 2, 0)::BIGINT AS common_pairs,
       common_pairs / nullif(merged_pairs, 0) AS pair_precision, common_pairs / nullif(linked_pairs, 0) AS pair_recall,
       avg(in_both / in_merged) AS case_precision, avg(in_both / in_linked) AS case_recall
FROM methods LEFT JOIN company USING (method)
GROUP BY method
