-- uses: cleaned_rates
WITH quotes AS (
    SELECT date, base_currency, target_currency AS code, exchange_rate AS rate
    FROM cleaned_rates WHERE target_currency <> base_currency
    UNION ALL
    SELECT DISTINCT date, base_currency, base_currency, 1.0 FROM cleaned_rates
),
implied AS (
    SELECT q.date, q.code, q.base_currency, q.rate / r.rate AS rate
    FROM quotes q JOIN quotes r ON r.date = q.date AND r.base_currency = q.base_currency AND r.code = 'EUR'
    WHERE q.code <> 'EUR'
)
SELECT date, code AS currency_code,
       coalesce(max(rate) FILTER (WHERE base_currency = 'EUR'), median(rate)) AS exchange_rate,
       bool_or(base_currency = 'EUR') AS published, count(*) AS sources
FROM implied
GROUP BY date, code
