-- Every Bronze pull's rates entries (a repeated key keeps its last value), cast leniently.
WITH tagged AS (
    SELECT *, row_number() OVER () AS pull_no FROM raw_rates
),
entries AS (
    SELECT t.pull_no, t.id, t.fetch_date, t.base_currency, t.inserted_at,
           e.key, e.value, e.type, e.id AS pos
    FROM tagged t,
         json_each(CASE WHEN CASE WHEN json_valid(t.raw_json) THEN json_type(t.raw_json, '$.rates') = 'OBJECT' END
                        THEN t.raw_json ELSE '{"rates": {}}' END, '$.rates') e
),
last_entries AS (
    SELECT *, row_number() OVER (PARTITION BY pull_no, key ORDER BY pos DESC) AS key_rank
    FROM entries
)
SELECT id, fetch_date, base_currency, key AS target_currency,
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
       CAST(inserted_at AS TIMESTAMP) AS inserted_at
FROM last_entries
WHERE key_rank = 1
