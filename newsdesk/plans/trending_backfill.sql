-- The trending report for every as_of from 2021-02-01 to 2023-01-01.
WITH runs AS (
    SELECT CAST(unnest(generate_series(DATE '2021-02-01', DATE '2023-01-01', INTERVAL 1 DAY)) AS DATE) AS as_of
), counts AS (
    SELECT r.as_of, k.industry_name, k.keyword, count(*) AS keyword_count
    FROM runs r JOIN keyword_articles k
      ON k.issue_date BETWEEN CAST(r.as_of - INTERVAL 1 MONTH AS DATE) AND CAST(r.as_of - INTERVAL 1 DAY AS DATE)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY as_of, industry_name
                                 ORDER BY keyword_count DESC, keyword ASC NULLS LAST) AS trend_rank
    FROM counts
)
SELECT industry_name, strftime(as_of - INTERVAL 1 DAY, '%Y-%m-%d') AS from_date, keyword, keyword_count,
       CAST(trend_rank AS INTEGER) AS trend_rank
FROM ranked WHERE trend_rank <= 20
