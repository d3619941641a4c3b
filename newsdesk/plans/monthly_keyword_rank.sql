-- Top 10 keywords per industry in the calendar month before $as_of's month.
WITH counts AS (
    SELECT industry_name, keyword, count(*) AS keyword_count
    FROM keyword_articles
    WHERE strftime(issue_date, '%Y-%m') = strftime(DATE '$as_of' - INTERVAL 1 MONTH, '%Y-%m')
    GROUP BY industry_name, keyword
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY industry_name
                                 ORDER BY keyword_count DESC, keyword ASC NULLS LAST) AS month_rank
    FROM counts
)
SELECT industry_name, strftime(DATE '$as_of' - INTERVAL 1 MONTH, '%Y-%m') AS reg_month,
       keyword, keyword_count, CAST(month_rank AS INTEGER) AS month_rank
FROM ranked WHERE month_rank <= 10
