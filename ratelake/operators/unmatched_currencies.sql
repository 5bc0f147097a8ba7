-- uses: cleaned_rates
-- Silver target codes the currency dimension does not know.
SELECT target_currency, count(*) AS silver_rows, count(DISTINCT base_currency) AS bases,
       min(date) AS first_date, max(date) AS last_date
FROM cleaned_rates s
WHERE NOT EXISTS (SELECT 1 FROM dim_currencies c WHERE c.currency_code = s.target_currency)
GROUP BY target_currency
