-- Largest companies per industry from the quote snapshot of $as_of.
WITH snap AS ($snapshot
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY industry_name
                                 ORDER BY market_cap DESC, corp_name, stock_code) AS r
    FROM snap WHERE industry_name <> '기타' AND market_cap IS NOT NULL
)
SELECT industry_name, reg_month, corp_name, CAST(r AS INTEGER) AS corp_rank FROM ranked WHERE r <= 10
