-- The currency dimension after applying the curated updates: the last update of a code wins.
WITH latest AS (
    SELECT currency_code, name, symbol, country
    FROM (SELECT *, row_number() OVER (PARTITION BY currency_code ORDER BY update_id DESC) AS r
          FROM currency_updates)
    WHERE r = 1
)
SELECT currency_code, name, symbol, country FROM dim_currencies d
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.currency_code = d.currency_code)
UNION ALL
SELECT currency_code, name, symbol, country FROM latest
