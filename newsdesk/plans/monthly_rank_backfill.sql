-- The monthly top-10 keyword report for every month 2021-01 .. 2022-12.
WITH counts AS (
    SELECT industry_name, keyword, strftime(issue_date, '%Y-%m') AS reg_month, count(*) AS keyword_count
    FROM keyword_articles
    WHERE issue_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reg_month, industry_name
                                 ORDER BY keyword_count DESC, keyword ASC NULLS LAST) AS month_rank
    FROM counts
)
SELECT industry_name, reg_month, keyword, keyword_count, CAST(month_rank AS INTEGER) AS month_rank
FROM ranked WHERE month_rank <= 10
