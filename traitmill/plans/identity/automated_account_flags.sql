WITH measured AS (
    SELECT account_id,
           count(*) OVER (PARTITION BY account_id ORDER BY epoch_us(occurred_at)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute,
           count(DISTINCT nullif(device_id, ''))
               OVER (PARTITION BY account_id, occurred_at::DATE) AS devices
    FROM (SELECT DISTINCT * FROM activity_log WHERE account_id IS NOT NULL)
)
SELECT account_id, max(in_minute) AS peak_minute, max(devices) AS peak_day_devices,
       peak_minute >= 60 AS is_robot, peak_day_devices >= 5 AS is_shared
FROM measured
GROUP BY account_id
