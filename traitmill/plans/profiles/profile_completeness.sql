WITH fields AS (
    SELECT account_id, unnest(range(9)) AS place,
           unnest(['email', 'full_name', 'city', 'phone', 'birth_date', 'hobbies', 'household',
                   'occupation', 'gender']) AS field,
           unnest([25, 15, 15, 10, 10, 10, 5, 5, 5]) AS worth,
           unnest([s.email, s.full_name, nullif(trim(city, ' '), ''), s.phone, s.birth_date::TEXT,
                   hobbies[1], household, occupation, s.gender]) IS NULL AS lacks
    FROM accounts
    JOIN {account_standardize} s USING (account_id)
    JOIN {tag_wide_table} USING (account_id)
    WHERE account_id NOT IN (SELECT account_id FROM consent_log WHERE decision = 'erase')
)
SELECT account_id, sum(if(lacks, 0, worth))::INT AS points,
       coalesce(list(field ORDER BY place) FILTER (lacks), []) AS missing, missing[1] AS ask_next
FROM fields
GROUP BY account_id
