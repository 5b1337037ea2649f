WITH usable AS (
    SELECT device_id FROM activity_log WHERE device_id <> ''
    GROUP BY device_id HAVING count(DISTINCT account_id) <= 20
), sightings AS (
    SELECT * FROM activity_log SEMI JOIN usable USING (device_id) WHERE account_id IS NOT NULL
)
SELECT e.event_id, s.account_id, s.event_id AS matched_event_id
FROM activity_log e
LEFT JOIN sightings s
    ON s.device_id = e.device_id
   AND s.occurred_at BETWEEN e.occurred_at - INTERVAL 30 DAY AND e.occurred_at + INTERVAL 30 DAY
WHERE e.account_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY e.event_id
    ORDER BY abs(epoch_us(s.occurred_at) - epoch_us(e.occurred_at)), s.occurred_at, s.event_id) = 1
