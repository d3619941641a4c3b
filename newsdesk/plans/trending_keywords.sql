-- Top 20 keywords per industry over the trailing month before $as_of.
WITH counts AS (
    SELECT industry_name, keyword, count(*) AS keyword_count
    FROM keyword_articles
    WHERE issue_date BETWEEN CAST(DATE '$as_of' - INTERVAL 1 MONTH AS DATE)
                         AND CAST(DATE '$as_of' - INTERVAL 1 DAY AS DATE)
    GROUP BY industry_name, keyword
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY industry_name
                                 ORDER BY keyword_count DESC, keyword ASC NULLS LAST) AS trend_rank
    FROM counts
)
SELECT industry_name,
       strftime(DATE '$as_of' - INTERVAL 1 DAY, '%Y-%m-%d') AS from_date,
       keyword, keyword_count, CAST(trend_rank AS INTEGER) AS trend_rank
FROM ranked
WHERE trend_rank <= 20
