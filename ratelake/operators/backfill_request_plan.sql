-- Every watched base and day of the 730 days up to the newest requested day of the landed
-- dated responses; weekends are skipped.
WITH run AS (
    SELECT max(requested_date) AS as_of FROM feed_responses WHERE request_kind = 'dated'
),
days AS (
    SELECT CAST(unnest(generate_series(as_of - INTERVAL 730 DAY, as_of, INTERVAL 1 DAY)) AS DATE) AS date
    FROM run
)
SELECT b.base_currency, days.date,
       CASE WHEN isodow(days.date) >= 6 THEN 'skip' ELSE 'fetch' END AS action
FROM (SELECT DISTINCT base_currency FROM watchlists) b, days
