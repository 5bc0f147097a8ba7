-- One code and name per entry of every catalogue body that is an object of strings.
WITH entries AS (
    SELECT c.list_id, c.fetched_at, e.key, e.value, e.type, e.id AS pos
    FROM currency_lists c,
         json_each(CASE WHEN CASE WHEN json_valid(c.body) THEN json_type(c.body) = 'OBJECT' END
                        THEN c.body ELSE '{}' END) e
),
usable AS (SELECT list_id FROM entries GROUP BY list_id HAVING bool_and(type = 'VARCHAR')),
last AS (
    SELECT *, row_number() OVER (PARTITION BY list_id, key ORDER BY pos DESC) AS key_rank
    FROM entries
)
SELECT list_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, key AS currency_code,
       value ->> '$' AS name
FROM last
WHERE key_rank = 1 AND list_id IN (SELECT list_id FROM usable)
