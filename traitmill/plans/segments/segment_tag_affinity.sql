WITH held AS (
    SELECT DISTINCT account_id, tag FROM tag_grants SEMI JOIN accounts USING (account_id)
    WHERE valid_from <= '2024-07-01' AND coalesce(valid_to > '2024-07-01', true)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY segment_id) AS size FROM {segment_membership}
), overall AS (
    SELECT tag, count(*) / (SELECT count(*) FROM accounts) AS overall_share FROM held GROUP BY tag
)
SELECT segment_id, tag, count(*) AS holders, holders / size AS segment_share, overall_share,
       segment_share / overall_share AS lift
FROM members JOIN held USING (account_id) JOIN overall USING (tag)
GROUP BY segment_id, tag, size, overall_share
