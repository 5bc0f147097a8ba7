-- uses: cleaned_rates
SELECT r.date, r.base_currency, r.target_currency, r.exchange_rate, l.level * v.value AS expected_rate
FROM cleaned_rates r
JOIN (SELECT a.date, a.base_currency, median(a.exchange_rate / b.exchange_rate) AS level
      FROM cleaned_rates a JOIN cleaned_rates b
        ON b.base_currency = 'USD' AND a.date = b.date AND a.target_currency = b.target_currency
      GROUP BY ALL HAVING count(*) >= 3) l ON r.date = l.date AND r.base_currency = l.base_currency
JOIN (SELECT c.date, c.target_currency, median(c.exchange_rate / k.level) AS value
      FROM cleaned_rates c
      JOIN (SELECT a.date, a.base_currency, median(a.exchange_rate / b.exchange_rate) AS level
            FROM cleaned_rates a JOIN cleaned_rates b
              ON b.base_currency = 'USD' AND a.date = b.date AND a.target_currency = b.target_currency
            GROUP BY ALL HAVING count(*) >= 3) k ON c.date = k.date AND c.base_currency = k.base_currency
      GROUP BY ALL HAVING count(*) >= 3) v ON r.date = v.date AND r.target_currency = v.target_currency
WHERE greatest(r.exchange_rate, l.level * v.value) > 1.2 * least(r.exchange_rate, l.level * v.value)
