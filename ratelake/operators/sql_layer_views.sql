-- uses: aggregated_rates
-- The SQL surface with each relation's row count.
SELECT 'raw_rates' AS name, 'table' AS kind, count(*) AS row_count FROM raw_rates
UNION ALL SELECT 'dim_currencies', 'table', count(*) FROM dim_currencies
UNION ALL SELECT 'dim_dates', 'table', count(*) FROM dim_dates
UNION ALL SELECT 'cleaned_rates', 'view', count(*) FROM cleaned_rates
UNION ALL SELECT 'aggregated_rates', 'view', count(*) FROM aggregated_rates
