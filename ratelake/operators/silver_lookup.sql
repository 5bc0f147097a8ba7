-- uses: cleaned_rates
-- Silver rows of every base, unfiltered.
SELECT * FROM cleaned_rates
