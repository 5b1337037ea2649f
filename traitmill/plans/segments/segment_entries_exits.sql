WITH existing AS (
    SELECT account_id, moment
    FROM accounts
    JOIN (VALUES (TIMESTAMP '2024-06-01'), (TIMESTAMP '2024-07-01')) AS moments(moment)
        ON created_at <= moment
), tagged AS (
    SELECT e.account_id, moment, list_distinct(list(tag)) AS tags
    FROM existing e LEFT JOIN tag_grants g
        ON g.account_id = e.account_id AND valid_from <= moment
       AND coalesce(valid_to, 'infinity') > moment
    GROUP BY e.account_id, moment
), rules AS (
    SELECT segment_id, list_distinct(coalesce(COLUMNS('.*_tags'), [])) AS '\0' FROM segment_rules
)
SELECT segment_id, account_id, if(max(moment) = '2024-07-01', 'entered', 'left') AS movement
FROM tagged JOIN rules
    ON list_has_all(tags, all_tags) AND NOT list_has_any(tags, no_tags)
   AND (len(any_tags) = 0 OR list_has_any(tags, any_tags))
GROUP BY segment_id, account_id
HAVING count(*) = 1
