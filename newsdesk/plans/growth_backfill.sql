-- The growth report for every month 2021-02 .. 2022-12.
WITH filed AS (
    SELECT DISTINCT corp_name, industry_name, market_cap, reg_month,
           CAST(strptime(reg_month || '-01', '%Y-%m-%d') AS DATE) AS m
    FROM monthly_caps
), cur AS (
    SELECT * FROM filed WHERE reg_month BETWEEN '2021-02' AND '2022-12'
      AND industry_name IS NOT NULL AND industry_name <> '기타'
), rated AS (
    SELECT c.corp_name, c.industry_name, c.reg_month,
           CASE WHEN p.market_cap <> 0 AND c.market_cap IS NOT NULL THEN
               sign(CAST(c.market_cap AS HUGEINT) - CAST(p.market_cap AS HUGEINT))
               * ((abs(CAST(c.market_cap AS HUGEINT) - CAST(p.market_cap AS HUGEINT)) * 20000
                   + CAST(p.market_cap AS HUGEINT)) // (2 * CAST(p.market_cap AS HUGEINT))) / 100.0
           END AS growth_rate
    FROM cur c LEFT JOIN filed p
      ON p.m = c.m - INTERVAL 1 MONTH AND p.corp_name = c.corp_name AND p.industry_name = c.industry_name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reg_month, industry_name
                                 ORDER BY growth_rate DESC NULLS LAST, corp_name) AS r
    FROM rated
)
SELECT industry_name, reg_month, corp_name, CAST(growth_rate AS DOUBLE) AS growth_rate,
       CAST(r AS INTEGER) AS corp_rank
FROM ranked WHERE r <= 10
