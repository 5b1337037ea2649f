WITH people AS (
    SELECT account_id, city, birth_date,
           regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g') AS name
    FROM accounts
    WHERE name <> '' AND city <> '' AND birth_date NOT IN ('', '1900-01-01')
), pairs AS (
    -- DuckDB counts edits in bytes, so each pair's characters are mapped to one-byte ones.
    SELECT a.account_id AS account_a, b.account_id AS account_b, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS characters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes(code)) AS bytes
    FROM people a JOIN people b USING (city, birth_date)
    WHERE a.account_id < b.account_id
)
SELECT account_a, account_b,
       levenshtein(translate(name_a, characters, bytes), translate(name_b, characters, bytes))::INT
           AS distance
FROM pairs
WHERE distance <= 2
