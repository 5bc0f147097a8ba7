-- uses: cleaned_rates
-- Per day and base in Bronze: Silver row count, expected and missing codes, and how many
-- missing codes the latest pull did carry.
WITH latest AS (
    SELECT fetch_date, base_currency,
           CASE WHEN CASE WHEN json_valid(raw_json) THEN json_type(raw_json, '$.rates') = 'OBJECT' END THEN json_keys(raw_json, '$.rates') ELSE []::VARCHAR[] END AS pull_keys
    FROM (SELECT *, row_number() OVER (PARTITION BY fetch_date, base_currency
                                       ORDER BY inserted_at DESC, id DESC) AS pull_rank
          FROM raw_rates)
    WHERE pull_rank = 1
),
codes AS (
    SELECT base_currency, upper(regexp_replace(unnest(string_split(coalesce(quotes, ''), ',')),
                                               '^\s+|\s+$', '', 'g')) AS code
    FROM watchlists
),
expected AS (
    SELECT base_currency, list_sort(list_distinct(list(code))) AS codes
    FROM codes WHERE code <> '' GROUP BY base_currency
),
found AS (
    SELECT date, base_currency, list(target_currency) AS codes, count(*) AS n
    FROM cleaned_rates GROUP BY date, base_currency
),
report AS (
    SELECT l.fetch_date, l.base_currency, coalesce(f.n, 0) AS rows_in_silver,
           coalesce(e.codes, []::VARCHAR[]) AS expected_currencies,
           list_sort(list_filter(coalesce(e.codes, []::VARCHAR[]),
                                 lambda x: NOT list_contains(coalesce(f.codes, []::VARCHAR[]), x)))
               AS missing_currencies,
           l.pull_keys
    FROM latest l
    LEFT JOIN expected e ON e.base_currency = l.base_currency
    LEFT JOIN found f ON f.date = l.fetch_date AND f.base_currency = l.base_currency
)
SELECT fetch_date, base_currency, rows_in_silver, expected_currencies, missing_currencies,
       CAST(len(list_filter(missing_currencies, lambda x: list_contains(pull_keys, x))) AS BIGINT)
           AS invalid_filtered_count
FROM report
