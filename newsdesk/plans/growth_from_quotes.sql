-- Fastest-growing companies per industry between the snapshots of $prev_day and $as_of.
WITH cur AS ($snapshot
), prev_all AS ($prev_snapshot
), prev AS (
    SELECT corp_name, industry_name, arg_min(market_cap, stock_code) AS market_cap
    FROM prev_all GROUP BY corp_name, industry_name
), rated AS (
    SELECT c.stock_code, c.corp_name, c.industry_name, c.reg_month,
           CASE WHEN p.market_cap <> 0 AND c.market_cap IS NOT NULL THEN
               sign(CAST(c.market_cap AS HUGEINT) - CAST(p.market_cap AS HUGEINT))
               * ((abs(CAST(c.market_cap AS HUGEINT) - CAST(p.market_cap AS HUGEINT)) * 20000
                   + CAST(p.market_cap AS HUGEINT)) // (2 * CAST(p.market_cap AS HUGEINT))) / 100.0
           END AS growth_rate
    FROM cur c LEFT JOIN prev p ON p.corp_name = c.corp_name AND p.industry_name = c.industry_name
    WHERE c.industry_name <> '기타'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY industry_name
                                 ORDER BY growth_rate DESC NULLS LAST, corp_name, stock_code) AS r
    FROM rated
)
SELECT industry_name, reg_month, corp_name, CAST(growth_rate AS DOUBLE) AS growth_rate,
       CAST(r AS INTEGER) AS corp_rank
FROM ranked WHERE r <= 10
