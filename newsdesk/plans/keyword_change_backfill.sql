-- Month-on-month keyword change for every month 2021-02 .. 2022-12.
WITH counts AS (
    SELECT industry_name, keyword, date_trunc('month', issue_date) AS m, count(*) AS keyword_count
    FROM keyword_articles WHERE issue_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY m, industry_name
                                 ORDER BY keyword_count DESC, keyword ASC NULLS LAST) AS r
    FROM counts
)
SELECT cur.industry_name, cur.keyword, strftime(cur.m, '%Y-%m') AS reg_month,
       cur.keyword_count - coalesce(prev.keyword_count, 0) AS increment,
       CAST(coalesce(prev.r, 0) - cur.r AS INTEGER) AS change_rank,
       CAST(cur.r AS INTEGER) AS month_rank
FROM ranked cur
LEFT JOIN ranked prev ON prev.industry_name = cur.industry_name AND prev.keyword = cur.keyword
                     AND prev.m = cur.m - INTERVAL 1 MONTH
WHERE cur.r <= 10 AND cur.m BETWEEN DATE '2021-02-01' AND DATE '2022-12-01'
