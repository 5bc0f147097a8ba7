-- uses: aggregated_rates
-- All Gold history, by date, base and target.
SELECT * FROM aggregated_rates ORDER BY date, base_currency, target_currency
