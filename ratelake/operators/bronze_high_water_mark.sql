-- The greatest rate date in Bronze per base.
SELECT base_currency, max(fetch_date) AS latest_fetch_date
FROM raw_rates
GROUP BY base_currency
