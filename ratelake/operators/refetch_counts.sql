-- Days and bases pulled at least twice, with their load-time span and a tie flag.
SELECT fetch_date, base_currency, count(*) AS pull_count,
       CAST(min(inserted_at) AS TIMESTAMP) AS first_inserted_at,
       CAST(max(inserted_at) AS TIMESTAMP) AS last_inserted_at,
       count(*) FILTER (WHERE inserted_at = newest) >= 2 AS tied
FROM (SELECT *, max(inserted_at) OVER (PARTITION BY fetch_date, base_currency) AS newest
      FROM raw_rates)
GROUP BY fetch_date, base_currency
HAVING count(*) >= 2
