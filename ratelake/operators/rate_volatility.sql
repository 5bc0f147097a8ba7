-- uses: cleaned_rates, aggregated_rates
SELECT base_currency, target_currency, CAST(date_trunc('month', date) AS DATE) AS month,
       count(rate_change_pct) AS changes, stddev_samp(rate_change_pct) AS volatility,
       coalesce(stddev_samp(rate_change_pct) > 2.0, false) AS unstable
FROM aggregated_rates
GROUP BY 1, 2, 3
