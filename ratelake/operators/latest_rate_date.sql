-- uses: cleaned_rates
-- The greatest Silver date over every base and target.
SELECT max(date) AS latest_date FROM cleaned_rates
