-- The largest-companies report for every month 2021-01 .. 2022-12.
WITH rows AS (
    SELECT DISTINCT corp_name, industry_name, market_cap, reg_month FROM monthly_caps
    WHERE reg_month BETWEEN '2021-01' AND '2022-12' AND market_cap IS NOT NULL
      AND industry_name IS NOT NULL AND industry_name <> '기타'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reg_month, industry_name
                                 ORDER BY market_cap DESC, corp_name) AS r
    FROM rows
)
SELECT industry_name, reg_month, corp_name, CAST(r AS INTEGER) AS corp_rank FROM ranked WHERE r <= 10
