-- For every distinct successful landing: can its body become an envelope, and the first rule
-- it fails (array, non-empty, objects, quote and rate keys, first date, first base, ISO date).
WITH landings AS (
    SELECT DISTINCT ON (response_id) response_id, body
    FROM feed_responses
    WHERE http_status = 200
),
shaped AS (
    SELECT response_id, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array
    FROM landings
),
elements AS (
    SELECT s.response_id, CAST(e.key AS INTEGER) AS pos, e.value, e.type
    FROM shaped s, json_each(CASE WHEN s.is_array THEN s.body ELSE '[]' END) e
),
folded AS (
    SELECT s.response_id, s.is_array, count(e.pos) AS n,
           coalesce(bool_and(e.type = 'OBJECT'), true) AS all_objects,
           coalesce(bool_and(e.type = 'OBJECT' AND json_exists(e.value, '$.quote')
                             AND json_exists(e.value, '$.rate')), true) AS all_quoted,
           max(CASE WHEN e.pos = 0 AND json_type(e.value, '$.date') = 'VARCHAR'
                    THEN e.value ->> '$.date' END) AS first_date,
           max(CASE WHEN e.pos = 0 AND json_type(e.value, '$.base') = 'VARCHAR'
                    THEN e.value ->> '$.base' END) AS first_base
    FROM shaped s LEFT JOIN elements e ON e.response_id = s.response_id
    GROUP BY s.response_id, s.is_array
),
checked AS (
    SELECT response_id,
           CASE
               WHEN NOT is_array THEN 'body is not a JSON array'
               WHEN n = 0 THEN 'body is an empty array'
               WHEN NOT all_objects THEN 'an element is not an object'
               WHEN NOT all_quoted THEN 'an element lacks quote or rate'
               WHEN coalesce(first_date, '') = '' THEN 'first element lacks a date'
               WHEN coalesce(first_base, '') = '' THEN 'first element lacks a base'
               WHEN NOT (regexp_matches(first_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         AND try_strptime(first_date, '%Y-%m-%d') IS NOT NULL)
                   THEN 'date is not a valid YYYY-MM-DD date'
           END AS reason
    FROM folded
)
SELECT response_id, reason IS NULL AS accepted, reason FROM checked
