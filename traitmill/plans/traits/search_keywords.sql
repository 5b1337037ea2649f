WITH terms AS (
    SELECT account_id, unnest(regexp_extract_all(lower(search_text), '[\p{L}\p{Nd}]+')) AS term
    FROM (SELECT DISTINCT * FROM activity_log)
    WHERE event_type = 'search' AND account_id IS NOT NULL
), weighted AS (
    SELECT account_id, term, count(*) AS uses,
           uses * ln((SELECT count(DISTINCT account_id) FROM terms)
                     / count(*) OVER (PARTITION BY term)) AS weight
    FROM terms GROUP BY account_id, term
)
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY round(weight, 9) DESC, term))::INT
           AS place,
       term, uses, weight
FROM weighted
QUALIFY place <= 5
