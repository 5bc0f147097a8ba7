-- uses: cleaned_rates
-- Series whose last Silver date is before the global latest one.
WITH last AS (
    SELECT base_currency, target_currency, max(date) AS last_date
    FROM cleaned_rates GROUP BY base_currency, target_currency
),
latest AS (SELECT max(date) AS d FROM cleaned_rates)
SELECT base_currency, target_currency, last_date,
       CAST(datediff('day', last_date, latest.d) AS INTEGER) AS days_behind
FROM last, latest
WHERE last_date < latest.d
