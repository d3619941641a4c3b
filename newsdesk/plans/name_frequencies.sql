-- Companies per stock name over the latest usable profiles.
WITH usable AS (
    SELECT corp_code, fetched_at, payload, payload->>'stock_name' AS stock_name
    FROM company_profiles
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND payload->>'status' = '000'
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY corp_code ORDER BY fetched_at DESC, payload DESC) AS r
        FROM usable) WHERE r = 1
)
SELECT stock_name, count(DISTINCT corp_code) AS n_companies
FROM latest WHERE stock_name IS NOT NULL GROUP BY stock_name
