WITH addresses AS (
    SELECT DISTINCT context.ip AS ip, try_cast(string_split(context.ip, '.') AS BIGINT[]) AS octets
    FROM activity_log WHERE regexp_full_match(context.ip, '\d{1,3}(\.\d{1,3}){3}')
), places AS (
    SELECT ip, first(city ORDER BY last_ip::HUGEINT - first_ip, block_id) AS city
    FROM addresses JOIN ip_blocks
        ON ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4]
           BETWEEN first_ip AND last_ip
    WHERE list_max(octets) <= 255 AND city IS NOT NULL
    GROUP BY ip
), located AS (
    SELECT DISTINCT account_id, occurred_at::DATE AS day, city
    FROM activity_log JOIN places ON context.ip = places.ip WHERE account_id IS NOT NULL
)
SELECT account_id, first(city ORDER BY days DESC, day DESC, city) AS city, max(days) AS city_days,
       count(DISTINCT day) AS located_days, count(DISTINCT city) AS cities
FROM (SELECT *, count(*) OVER (PARTITION BY account_id, city) AS days FROM located)
GROUP BY account_id
