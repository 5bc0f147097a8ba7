-- uses: aggregated_rates
-- Per series and calendar month: first, last, lowest, highest and mean rate.
SELECT base_currency, target_currency, CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(*) AS observations, min(date) AS first_date, max(date) AS last_date,
       arg_min(exchange_rate, date) AS first_rate, arg_max(exchange_rate, date) AS last_rate,
       min(exchange_rate) AS low_rate, max(exchange_rate) AS high_rate,
       avg(exchange_rate) AS mean_rate
FROM aggregated_rates
GROUP BY base_currency, target_currency, date_trunc('month', date)
