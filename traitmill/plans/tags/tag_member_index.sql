WITH held AS (
    SELECT DISTINCT tag, account_id >> 16 AS block, (account_id & 65535)::INT AS position
    FROM tag_grants WHERE valid_from <= '2024-07-01' AND coalesce(valid_to > '2024-07-01', true)
)
SELECT tag, block, count(*) AS members, list(position ORDER BY position) AS offsets
FROM held
GROUP BY tag, block
