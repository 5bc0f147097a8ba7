-- uses: cleaned_rates
-- Per Silver series: span, observations, last rate and weekdays without a row.
WITH s AS (
    SELECT base_currency, target_currency, min(date) AS first_date, max(date) AS last_date,
           count(*) AS observations, arg_max(exchange_rate, date) AS last_rate,
           count(*) FILTER (WHERE isodow(date) <= 5) AS weekday_rows
    FROM cleaned_rates GROUP BY base_currency, target_currency
)
SELECT base_currency, target_currency, first_date, last_date, observations, last_rate,
       CAST(len(list_filter(generate_series(first_date, last_date, INTERVAL 1 DAY),
                            lambda d: isodow(d) <= 5)) - weekday_rows AS BIGINT) AS missing_weekdays
FROM s
