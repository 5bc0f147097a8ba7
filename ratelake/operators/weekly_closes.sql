-- uses: aggregated_rates
-- Per series and Monday-start week: the last rate of the week and its change on the prior week.
WITH weekly AS (
    SELECT base_currency, target_currency, CAST(date_trunc('week', date) AS DATE) AS week_start,
           max(date) AS close_date, arg_max(exchange_rate, date) AS close_rate,
           count(*) AS observations
    FROM aggregated_rates
    GROUP BY base_currency, target_currency, date_trunc('week', date)
)
SELECT base_currency, target_currency, week_start, close_date, close_rate, observations,
       round((close_rate - lag(close_rate) OVER w) / lag(close_rate) OVER w * 100.0, 4) + 0.0
           AS change_pct
FROM weekly
WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY week_start)
