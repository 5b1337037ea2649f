WITH usable AS (
    SELECT DISTINCT *, coalesce(valid_to, 'infinity') AS ends_at
    FROM tag_grants WHERE coalesce(valid_to > valid_from, true)
), openings AS (
    SELECT DISTINCT account_id, tag, valid_from FROM usable g
    WHERE NOT EXISTS (
        SELECT 1 FROM usable e
        WHERE e.account_id = g.account_id AND e.tag = g.tag
          AND e.valid_from < g.valid_from AND e.ends_at >= g.valid_from)
)
SELECT g.account_id, g.tag, o.valid_from, nullif(max(ends_at), 'infinity') AS valid_to,
       count(*) AS grants, max(confidence) AS confidence
FROM usable g
ASOF JOIN openings o
    ON o.account_id = g.account_id AND o.tag = g.tag AND g.valid_from >= o.valid_from
GROUP BY g.account_id, g.tag, o.valid_from
