WITH tags AS (
    SELECT tag, lower(trim(tag, ' ')) AS form, count(DISTINCT account_id) AS accounts
    FROM tag_grants GROUP BY tag
), pairs AS (
    -- DuckDB counts edits in bytes, so each pair's characters are mapped to one-byte ones.
    SELECT a.*, b.tag AS suggestion, b.accounts AS suggestion_accounts, b.form AS near,
           array_to_string(list_distinct(string_split(a.form || b.form, '')), '') AS characters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes(code)) AS bytes
    FROM tags a JOIN tags b ON b.accounts >= 10 * a.accounts
)
SELECT tag, accounts, suggestion, suggestion_accounts,
       levenshtein(translate(form, characters, bytes), translate(near, characters, bytes))::INT
           AS distance
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY tag ORDER BY distance, suggestion_accounts DESC, suggestion) = 1
