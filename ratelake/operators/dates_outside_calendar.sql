-- uses: cleaned_rates
-- Silver dates the calendar dimension lacks.
SELECT date, count(*) AS silver_rows
FROM cleaned_rates s
WHERE NOT EXISTS (SELECT 1 FROM dim_dates d WHERE d.date = s.date)
GROUP BY date
