-- The calendar extended over 730 days before and 30 days after the newest Bronze date.
WITH span AS (SELECT max(fetch_date) - INTERVAL 730 DAY AS s, max(fetch_date) + INTERVAL 30 DAY AS e
              FROM raw_rates),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT date, year, month, day, day_of_week, is_weekday FROM dim_dates
UNION ALL
SELECT date, CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), CAST(day(date) AS INTEGER),
       CAST(isodow(date) - 1 AS INTEGER), CASE WHEN isodow(date) <= 5 THEN 1 ELSE 0 END
FROM days
WHERE NOT EXISTS (SELECT 1 FROM dim_dates d WHERE d.date = days.date)
