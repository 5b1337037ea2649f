WITH people AS (
    SELECT account_id, city, year(s.birth_date) // 10 * 10 AS decade, s.gender AS clean_gender
    FROM accounts
    JOIN {account_standardize} s USING (account_id)
    JOIN {consent_state} USING (account_id)
    WHERE purpose = 'sharing' AND allowed
), by_three AS (
    SELECT *, count(*) OVER (PARTITION BY decade, clean_gender, city) >= 10 AS three FROM people
), by_two AS (
    SELECT *, count(*) OVER (PARTITION BY three, decade, clean_gender) >= 10 AS two FROM by_three
), by_one AS (
    SELECT *, count(*) OVER (PARTITION BY two, decade) >= 10 AS one FROM by_two
), spending AS (
    SELECT account_id, sum(amount_cents) AS spend
    FROM (SELECT DISTINCT * FROM purchases WHERE status = 'paid' AND ordered_at < '2024-07-01')
    GROUP BY account_id
)
SELECT one::INT + two::INT + three::INT AS detail, if(one, decade::INT, NULL) AS birth_decade,
       if(two, clean_gender, NULL) AS gender, if(three, city, NULL) AS city,
       count(*) AS accounts, count(spend) AS buyers,
       if(count(spend) >= 10, sum(spend), NULL)::BIGINT AS spend_cents
FROM by_one LEFT JOIN spending USING (account_id)
GROUP BY ALL
HAVING count(*) >= 10
