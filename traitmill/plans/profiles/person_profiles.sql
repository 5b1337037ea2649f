WITH RECURSIVE personal AS (
    SELECT p.*, created_at FROM {profile_full_build} p JOIN accounts USING (account_id)
    ANTI JOIN (FROM {automated_account_flags} WHERE is_robot OR is_shared) USING (account_id)
), private AS (
    SELECT * FROM (SELECT DISTINCT id_type, id_value, account_id FROM identity_links)
    WHERE id_value <> ''
    QUALIFY count(*) OVER (PARTITION BY id_type, id_value) <= 20
), edges AS (
    SELECT DISTINCT a.account_id AS here, b.account_id AS there
    FROM private a JOIN private b USING (id_type, id_value)
    WHERE there IN (SELECT account_id FROM personal)
), reached(account_id, other) AS (
    SELECT account_id, account_id FROM personal
    UNION
    SELECT account_id, there FROM reached JOIN edges ON other = here
)
SELECT person_id, count(*) AS accounts, min(created_at) AS first_created_at,
       last(city ORDER BY created_at, account_id) FILTER (city IS NOT NULL) AS city,
       sum(events)::BIGINT AS events, max(last_seen_at) AS last_seen_at,
       sum(purchases)::BIGINT AS purchases, sum(spend_cents)::BIGINT AS spend_cents
FROM (SELECT account_id, min(other) AS person_id FROM reached GROUP BY account_id)
JOIN personal USING (account_id)
GROUP BY person_id
