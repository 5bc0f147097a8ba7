-- uses: aggregated_rates
-- Gold rows on the single latest Silver date, by target then base.
SELECT * FROM aggregated_rates
WHERE date = (SELECT max(date) FROM cleaned_rates)
ORDER BY target_currency, base_currency
