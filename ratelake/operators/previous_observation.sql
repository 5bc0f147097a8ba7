-- uses: cleaned_rates
-- Each Silver row with its series' previous row and the gap in days.
SELECT date, base_currency, target_currency, exchange_rate,
       lag(date) OVER w AS prev_date,
       lag(exchange_rate) OVER w AS prev_rate,
       CAST(datediff('day', lag(date) OVER w, date) AS INTEGER) AS gap_days
FROM cleaned_rates
WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY date)
