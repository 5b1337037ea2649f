WITH RECURSIVE messages AS (
    SELECT send_id, s.account_id, campaign, sent_at,
           row_number() OVER (PARTITION BY s.account_id ORDER BY sent_at, send_id) AS place,
           CASE WHEN bool_or(decision = 'erase') THEN 'erased'
                WHEN last(decision ORDER BY decided_at, decision)
                     FILTER (purpose = 'marketing' AND decision IN ('grant', 'withdraw'))
                     IS DISTINCT FROM 'grant' THEN 'no_consent' END AS objection
    FROM campaign_sends s
    LEFT JOIN consent_log c ON c.account_id = s.account_id AND decided_at <= sent_at
    WHERE arm = 'contacted' GROUP BY send_id, s.account_id, campaign, sent_at
), walk AS (
    SELECT DISTINCT account_id, 0::BIGINT AS place, 0::BIGINT AS recent, []::TIMESTAMP[] AS allowed
    FROM messages
    UNION ALL
    SELECT account_id, place, len(in_week),
           if(objection IS NULL AND len(in_week) < 3, list_append(in_week, sent_at), in_week)
    FROM (SELECT m.*, [time FOR time IN allowed IF time > sent_at - INTERVAL 7 DAY] AS in_week
          FROM walk w JOIN messages m ON m.account_id = w.account_id AND m.place = w.place + 1)
)
SELECT send_id, account_id, campaign,
       coalesce(objection, if(recent = 3, 'over_limit', 'allowed')) AS verdict,
       recent::INT AS recent_allowed
FROM messages JOIN walk USING (account_id, place)
