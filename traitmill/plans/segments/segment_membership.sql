WITH held AS (
    SELECT account_id, tag FROM tag_grants
    WHERE valid_from <= '2024-07-01' AND coalesce(valid_to > '2024-07-01', true)
), tagged AS (
    SELECT account_id, list_distinct(list(tag)) AS tags
    FROM accounts LEFT JOIN held USING (account_id) GROUP BY account_id
), rules AS (
    SELECT segment_id, list_distinct(coalesce(COLUMNS('.*_tags'), [])) AS '\0' FROM segment_rules
)
SELECT segment_id, account_id, len(list_intersect(tags, any_tags))::INT AS matched_any
FROM tagged JOIN rules
    ON list_has_all(tags, all_tags) AND NOT list_has_any(tags, no_tags)
   AND (len(any_tags) = 0 OR list_has_any(tags, any_tags))
