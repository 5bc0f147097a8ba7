-- uses: cleaned_rates
SELECT p.day AS date, p.base_currency, p.target_currency, r.exchange_rate, r.date AS rate_date,
       date_diff('day', r.date, p.day)::INTEGER AS days_old
FROM (SELECT s.base_currency, s.target_currency, d.day::DATE AS day
      FROM (SELECT DISTINCT base_currency, target_currency FROM cleaned_rates) s,
           (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM cleaned_rates) d) p
ASOF JOIN cleaned_rates r
  ON p.base_currency = r.base_currency AND p.target_currency = r.target_currency AND p.day >= r.date
