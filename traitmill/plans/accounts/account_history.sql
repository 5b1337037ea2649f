WITH statements(account_id, attr, attr_value, stated_at, change_id) AS (
    SELECT account_id, attr, new_value, changed_at, change_id
    FROM account_changes WHERE op = 'set' AND attr IN ('city', 'tier')
    UNION ALL
    SELECT account_id, unnest(['city', 'tier']), NULL, changed_at, change_id
    FROM account_changes WHERE op = 'delete'
    UNION ALL
    SELECT account_id, unnest(['city', 'tier']), unnest([city, tier]), created_at, NULL
    FROM accounts
), counted AS (
    SELECT * FROM statements
    QUALIFY row_number() OVER (
        PARTITION BY account_id, attr, stated_at ORDER BY change_id DESC NULLS LAST) = 1
), differing AS (
    SELECT * FROM counted
    QUALIFY attr_value IS DISTINCT FROM
        lag(attr_value) OVER (PARTITION BY account_id, attr ORDER BY stated_at)
)
SELECT account_id, attr, stated_at AS valid_from,
       lead(stated_at) OVER (PARTITION BY account_id, attr ORDER BY stated_at) AS valid_to,
       attr_value
FROM differing
QUALIFY attr_value IS NOT NULL
