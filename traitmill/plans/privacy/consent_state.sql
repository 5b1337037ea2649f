SELECT account_id, purpose,
       first(decision ORDER BY decided_at DESC, decision DESC) = 'grant'
           AND account_id NOT IN (SELECT account_id FROM consent_log WHERE decision = 'erase')
           AS allowed,
       max(decided_at) AS decided_at,
       count(DISTINCT record_id) FILTER (decision = 'withdraw') AS withdrawals
FROM consent_log
WHERE decision IN ('grant', 'withdraw') AND purpose IS NOT NULL
GROUP BY account_id, purpose
