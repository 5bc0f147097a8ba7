-- uses: pull_entries
-- Every moment at which a pull of the day arrived, with the rate that each code showed from then on.
SELECT date, base_currency, target_currency, exchange_rate, min(moment) AS valid_from,
       CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END AS valid_to
FROM (
    SELECT *, moment_no - row_number() OVER (PARTITION BY date, base_currency, target_currency, exchange_rate
                                             ORDER BY moment_no) AS island
    FROM (
        SELECT m.fetch_date AS date, m.base_currency, e.target_currency, e.exchange_rate, m.moment, m.until, m.moment_no
        FROM (SELECT fetch_date, base_currency, inserted_at::TIMESTAMP AS moment, max(id) AS id,
                     lead(inserted_at::TIMESTAMP) OVER w AS until, row_number() OVER w AS moment_no
              FROM raw_rates GROUP BY fetch_date, base_currency, inserted_at
              WINDOW w AS (PARTITION BY fetch_date, base_currency ORDER BY inserted_at)) m
        JOIN pull_entries e ON e.id = m.id
        WHERE e.exchange_rate > 0))
GROUP BY date, base_currency, target_currency, exchange_rate, island
