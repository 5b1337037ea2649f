WITH held AS (
    SELECT account_id, split_part(tag, ':', 1) AS tag_group,
           substr(tag, strpos(tag, ':') + 1) AS value,
           row_number() OVER (
               ORDER BY confidence DESC NULLS LAST, valid_from DESC, grant_id DESC) AS place
    FROM tag_grants
    WHERE valid_from <= '2024-07-01' AND coalesce(valid_to > '2024-07-01', true)
      AND contains(tag, ':')
)
SELECT account_id,
       min_by(value, place) FILTER (tag_group = 'occupation') AS occupation,
       min_by(value, place) FILTER (tag_group = 'contact') AS contact,
       min_by(value, place) FILTER (tag_group = 'household') AS household,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (tag_group = 'hobby'), []) AS hobbies,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (tag_group = 'program'), []) AS programs
FROM accounts LEFT JOIN held USING (account_id)
GROUP BY account_id
