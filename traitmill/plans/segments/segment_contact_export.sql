SELECT segment_id, sha256(lower(trim(email, ' '))) AS email_sha256, count(*) AS accounts
FROM accounts JOIN {segment_membership} USING (account_id) JOIN {consent_state} USING (account_id)
WHERE purpose = 'marketing' AND allowed AND email LIKE '%@%' AND email NOT LIKE '%@%@%'
GROUP BY ALL
