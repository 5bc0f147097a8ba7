WITH readable AS (
    SELECT list_id, fetched_at, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body FROM currency_lists
),
entries AS (
    SELECT l.list_id, l.fetched_at, e.key, e.value, e.type, e.id AS place FROM readable l, json_each(l.body) e
),
newest AS (
    SELECT list_id FROM entries GROUP BY list_id, fetched_at HAVING bool_and(type = 'VARCHAR')
    ORDER BY fetched_at DESC, list_id DESC LIMIT 1
)
SELECT currency_code, name, symbol, country FROM dim_currencies
UNION ALL
SELECT key, arg_max(value ->> '$', place), NULL, NULL
FROM entries JOIN newest USING (list_id)
WHERE key NOT IN (SELECT currency_code FROM dim_currencies)
GROUP BY key
