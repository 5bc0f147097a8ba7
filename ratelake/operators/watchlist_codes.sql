-- One upper-case watched code per base: split on commas, trimmed, empty items dropped.
SELECT DISTINCT base_currency, code AS currency_code
FROM (SELECT base_currency,
             upper(regexp_replace(unnest(string_split(coalesce(quotes, ''), ',')),
                                  '^\s+|\s+$', '', 'g')) AS code
      FROM watchlists)
WHERE code <> ''
