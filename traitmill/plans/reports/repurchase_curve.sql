WITH buyers AS (
    SELECT coalesce(channel, 'unknown') AS channel,
           list_sort(list(DISTINCT ordered_at::DATE)) AS days, len(days) > 1 AS came_back,
           ((coalesce(days[2], DATE '2024-07-01') - days[1]) // 7)::INT AS week_no
    FROM purchases JOIN accounts USING (account_id)
    WHERE status = 'paid' AND ordered_at < '2024-07-01'
    GROUP BY account_id, accounts.channel
), weeks AS (
    SELECT channel, watched::INT AS week_no, count(*) AS waiting,
           count(*) FILTER (came_back AND watched = week_no) AS returned
    FROM (SELECT *, unnest(range(week_no + 1)) AS watched FROM buyers) GROUP BY channel, watched
)
SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY channel ORDER BY week_no)
              AS returned_share
FROM weeks
