WITH erased AS (
    SELECT account_id FROM consent_log WHERE decision = 'erase'
), devices AS (
    SELECT id_value FROM identity_links WHERE id_type = 'device' AND id_value <> ''
    GROUP BY id_value HAVING bool_and(account_id IN (FROM erased))
), counts(table_name, rows_before, rows_removed, rows_anonymized) AS (
    SELECT 'accounts', count(*), count(*) FILTER (account_id IN (FROM erased)), 0 FROM accounts
    UNION ALL
    SELECT 'account_changes', count(*), count(*) FILTER (account_id IN (FROM erased)), 0
    FROM account_changes
    UNION ALL
    SELECT 'identity_links', count(*), count(*) FILTER (account_id IN (FROM erased)), 0
    FROM identity_links
    UNION ALL
    SELECT 'tag_grants', count(*), count(*) FILTER (account_id IN (FROM erased)), 0 FROM tag_grants
    UNION ALL
    SELECT 'activity_log', count(*),
           count(*) FILTER (account_id IN (FROM erased)
                            OR account_id IS NULL AND device_id IN (FROM devices)), 0
    FROM activity_log
    UNION ALL
    SELECT 'purchases', count(*), 0, count(*) FILTER (account_id IN (FROM erased)) FROM purchases
)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
