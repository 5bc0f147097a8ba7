-- uses: cleaned_rates
WITH neighbours AS (
    SELECT date, base_currency, target_currency, exchange_rate,
           lag(exchange_rate) OVER series AS prev_rate, lead(exchange_rate) OVER series AS next_rate
    FROM cleaned_rates
    WINDOW series AS (PARTITION BY base_currency, target_currency ORDER BY date)
)
SELECT date, base_currency, target_currency, exchange_rate, prev_rate, next_rate
FROM neighbours
WHERE prev_rate IS NOT NULL AND next_rate IS NOT NULL
  AND greatest(prev_rate, next_rate) <= 1.2 * least(prev_rate, next_rate)
  AND greatest(exchange_rate, prev_rate) > 1.2 * least(exchange_rate, prev_rate)
  AND greatest(exchange_rate, next_rate) > 1.2 * least(exchange_rate, next_rate)
