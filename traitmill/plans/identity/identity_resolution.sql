WITH RECURSIVE private AS (
    SELECT * FROM (SELECT DISTINCT id_type, id_value, account_id FROM identity_links)
    WHERE id_value <> ''
    QUALIFY count(*) OVER (PARTITION BY id_type, id_value) <= 20
), edges AS (
    SELECT DISTINCT a.account_id AS here, b.account_id AS there
    FROM private a JOIN private b USING (id_type, id_value)
), reached(account_id, other) AS (
    SELECT account_id, account_id
    FROM (SELECT account_id FROM accounts UNION SELECT account_id FROM identity_links)
    UNION
    SELECT account_id, there FROM reached JOIN edges ON other = here
)
SELECT account_id, min(other) AS person_id, count(*) AS person_size
FROM reached
GROUP BY account_id
