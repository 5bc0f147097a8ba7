-- uses: pull_entries
-- Codes carried by at least two pulls of one day and base: first and last cast value in
-- load order, and how many distinct values (NULL counting as one).
SELECT fetch_date, base_currency, target_currency, count(*) AS pulls,
       list(exchange_rate ORDER BY inserted_at, id)[1] AS first_rate,
       list(exchange_rate ORDER BY inserted_at, id)[-1] AS last_rate,
       count(DISTINCT exchange_rate) + max(CASE WHEN exchange_rate IS NULL THEN 1 ELSE 0 END)
           AS distinct_values
FROM pull_entries
GROUP BY fetch_date, base_currency, target_currency
HAVING count(*) >= 2
