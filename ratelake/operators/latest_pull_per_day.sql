-- The pull Silver reads for each day and base, with the day's pull count.
SELECT fetch_date, base_currency, id, CAST(inserted_at AS TIMESTAMP) AS inserted_at, raw_json,
       pull_count
FROM (SELECT *,
             row_number() OVER (PARTITION BY fetch_date, base_currency
                                ORDER BY inserted_at DESC, id DESC) AS pull_rank,
             count(*) OVER (PARTITION BY fetch_date, base_currency) AS pull_count
      FROM raw_rates)
WHERE pull_rank = 1
