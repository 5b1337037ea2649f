WITH lists AS (
    SELECT segment_id, list_distinct(list(account_id)) AS ids
    FROM segment_rules LEFT JOIN {segment_membership} USING (segment_id) GROUP BY segment_id
)
SELECT a.segment_id AS segment_a, b.segment_id AS segment_b,
       len(a.ids) AS size_a, len(b.ids) AS size_b, len(list_intersect(a.ids, b.ids)) AS shared,
       shared / nullif(size_a + size_b - shared, 0) AS jaccard
FROM lists a JOIN lists b ON a.segment_id < b.segment_id
