WITH objects AS (
    SELECT line_id, received_at,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
           END AS body
    FROM tracker_lines
), members AS (
    SELECT *,
           CASE WHEN json_type(body, '$.event_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.event_id' AS BIGINT) END AS event_id,
           CASE WHEN regexp_full_match(body ->> '$.ts',
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                    || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN make_timestamp(epoch_us(try_cast(body ->> '$.ts' AS TIMESTAMPTZ)))
           END AS occurred_at,
           CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN body ->> '$.type' END AS event_type,
           CASE WHEN json_type(body, '$.account_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.account_id' AS BIGINT) END AS account_id
    FROM objects
), valid AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, line_id) AS arrival
    FROM members
    WHERE event_id IS NOT NULL AND occurred_at IS NOT NULL AND event_type IS NOT NULL
      AND (account_id IS NOT NULL OR coalesce(json_type(body, '$.account_id'), 'NULL') = 'NULL')
)
SELECT line_id,
       CASE WHEN objects.body IS NULL THEN 'malformed'
            WHEN arrival IS NULL THEN 'invalid'
            WHEN arrival > 1 THEN 'duplicate'
            ELSE 'accepted' END AS status,
       event_id, occurred_at, event_type, account_id
FROM objects LEFT JOIN valid USING (line_id)
