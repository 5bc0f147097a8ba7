-- uses: cleaned_rates
-- The stored Silver table equals Silver row for row.
SELECT * FROM cleaned_rates
