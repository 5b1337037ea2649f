WITH RECURSIVE bought AS (
    SELECT DISTINCT account_id, category FROM purchases JOIN products USING (product_id)
    WHERE status = 'paid' AND account_id IS NOT NULL AND category IS NOT NULL
), buyers AS (
    SELECT category, list(account_id) AS ids, (SELECT count(DISTINCT account_id) FROM bought) AS n
    FROM bought GROUP BY category
), frequent AS (
    SELECT [category] AS items, ids FROM buyers WHERE len(ids) >= greatest(3, n / 500)
    UNION ALL
    SELECT list_append(items, category), list_intersect(f.ids, b.ids)
    FROM frequent f JOIN buyers b ON category > items[-1]
    WHERE len(list_intersect(f.ids, b.ids)) >= greatest(3, n / 500)
), rules AS (
    SELECT [item FOR item IN items IF item <> consequent] AS antecedent, consequent, accounts
    FROM (SELECT items, unnest(items) AS consequent, len(ids) AS accounts FROM frequent)
)
SELECT rules.*, accounts / len(f.ids) AS confidence, confidence * n / len(b.ids) AS lift
FROM rules JOIN frequent f ON f.items = antecedent JOIN buyers b ON b.category = consequent
WHERE confidence >= 0.5
