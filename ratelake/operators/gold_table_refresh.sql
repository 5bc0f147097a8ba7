-- uses: aggregated_rates
-- The stored Gold table equals Gold row for row.
SELECT * FROM aggregated_rates
