-- Silver rates over raw_rates, in portable SQL: latest pull per day and base,
-- its rates object unnested (a repeated key keeps its last value), the value
-- cast leniently, and only positive rates kept.
WITH ranked AS (
    SELECT fetch_date, base_currency, inserted_at,
           CASE WHEN CASE WHEN json_valid(raw_json) THEN json_type(raw_json, '$.rates') = 'OBJECT' END
                THEN raw_json ELSE '{"rates": {}}' END AS envelope,
           row_number() OVER (PARTITION BY fetch_date, base_currency
                              ORDER BY inserted_at DESC, id DESC) AS pull_rank
    FROM raw_rates
),
entries AS (
    SELECT r.fetch_date, r.base_currency, r.inserted_at, e.key, e.value, e.type, e.id AS pos
    FROM ranked r, json_each(r.envelope, '$.rates') e
    WHERE r.pull_rank = 1
),
last_entries AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_date, base_currency, key
                                 ORDER BY pos DESC) AS key_rank
    FROM entries
),
cast_entries AS (
    SELECT fetch_date AS date, base_currency, key AS target_currency,
           CASE type
               WHEN 'NULL' THEN NULL
               WHEN 'BOOLEAN' THEN CASE WHEN value::VARCHAR = 'true' THEN 1.0 ELSE 0.0 END
               WHEN 'VARCHAR' THEN coalesce(try_cast(nullif(regexp_extract(
                   value ->> '$', '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1),
                   '') AS DOUBLE), 0.0)
               WHEN 'ARRAY' THEN 0.0
               WHEN 'OBJECT' THEN 0.0
               ELSE CAST(value::VARCHAR AS DOUBLE)
           END AS exchange_rate,
           CAST(inserted_at AS TIMESTAMP) AS load_timestamp
    FROM last_entries
    WHERE key_rank = 1
)
SELECT date, base_currency, target_currency, exchange_rate, load_timestamp
FROM cast_entries
WHERE exchange_rate IS NOT NULL AND exchange_rate > 0
