WITH tidy AS (
    SELECT account_id, lower(trim(email, ' ')) AS address,
           nullif(trim(COLUMNS(['full_name', 'phone', 'city']), ' '), '') AS '\0',
           row_number() OVER (ORDER BY created_at, account_id) AS arrival
    FROM accounts
), keyed AS (
    SELECT *, CASE WHEN address LIKE '%@%' AND address NOT LIKE '%@%@%'
                    AND count(*) OVER (PARTITION BY address) <= 20 THEN address END AS email
    FROM tidy
)
SELECT min_by(account_id, arrival) AS master_id,
       list(account_id ORDER BY account_id) AS account_ids,
       email,
       max_by(full_name, arrival) FILTER (full_name IS NOT NULL) AS full_name,
       max_by(phone, arrival) FILTER (phone IS NOT NULL) AS phone,
       max_by(city, arrival) FILTER (city IS NOT NULL) AS city
FROM keyed
GROUP BY email, CASE WHEN email IS NULL THEN account_id END
