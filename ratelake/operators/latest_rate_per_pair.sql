-- uses: aggregated_rates
-- The last Gold row of every series.
SELECT * EXCLUDE (pair_rank)
FROM (SELECT *, row_number() OVER (PARTITION BY base_currency, target_currency
                                   ORDER BY date DESC) AS pair_rank
      FROM aggregated_rates)
WHERE pair_rank = 1
