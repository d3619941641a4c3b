-- Change of last month's top 10 against the month before (previous ranks uncut).
WITH counts AS (
    SELECT industry_name, keyword, strftime(issue_date, '%Y-%m') AS reg_month, count(*) AS keyword_count
    FROM keyword_articles WHERE issue_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reg_month, industry_name
                                 ORDER BY keyword_count DESC, keyword ASC NULLS LAST) AS r
    FROM counts
), cur AS (
    SELECT * FROM ranked
    WHERE reg_month = strftime(DATE '$as_of' - INTERVAL 1 MONTH, '%Y-%m') AND r <= 10
), prev AS (
    SELECT * FROM ranked WHERE reg_month = strftime(DATE '$as_of' - INTERVAL 2 MONTH, '%Y-%m')
)
SELECT cur.industry_name, cur.keyword, cur.reg_month,
       cur.keyword_count - coalesce(prev.keyword_count, 0) AS increment,
       CAST(coalesce(prev.r, 0) - cur.r AS INTEGER) AS change_rank,
       CAST(cur.r AS INTEGER) AS month_rank
FROM cur LEFT JOIN prev ON prev.industry_name = cur.industry_name AND prev.keyword = cur.keyword
