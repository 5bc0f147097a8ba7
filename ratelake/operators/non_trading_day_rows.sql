-- uses: cleaned_rates
-- Silver rows dated on a Saturday (5) or Sunday (6).
SELECT *, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
FROM cleaned_rates
WHERE isodow(date) >= 6
