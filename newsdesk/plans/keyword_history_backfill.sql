-- The 12-month history for the first day of every month 2022-01-01 .. 2023-01-01.
WITH runs AS (
    SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2023-01-01', INTERVAL 1 MONTH)) AS DATE) AS as_of
), counts AS (
    SELECT r.as_of, k.industry_name, k.keyword, count(*) AS keyword_count
    FROM runs r JOIN keyword_articles k
      ON k.issue_date BETWEEN CAST(r.as_of - INTERVAL 1 MONTH AS DATE) AND CAST(r.as_of - INTERVAL 1 DAY AS DATE)
    GROUP BY ALL
), pairs AS (
    SELECT as_of, industry_name, keyword FROM (
        SELECT *, row_number() OVER (PARTITION BY as_of, industry_name
                                     ORDER BY keyword_count DESC, keyword ASC NULLS LAST) AS r
        FROM counts) WHERE r <= 20
), grid AS (
    SELECT p.*, CAST(unnest(generate_series(date_trunc('month', p.as_of) - INTERVAL 12 MONTH,
                                            date_trunc('month', p.as_of) - INTERVAL 1 MONTH,
                                            INTERVAL 1 MONTH)) AS DATE) AS m
    FROM pairs p
), mc AS (
    SELECT industry_name, keyword, date_trunc('month', issue_date) AS m, count(*) AS c
    FROM keyword_articles WHERE issue_date IS NOT NULL
    GROUP BY ALL
)
SELECT g.keyword, strftime(g.m, '%Y-%m') AS reg_month, g.industry_name, coalesce(mc.c, 0) AS keyword_count,
       strftime(g.as_of - INTERVAL 1 DAY, '%Y-%m-%d') AS input_date
FROM grid g
LEFT JOIN mc ON mc.industry_name = g.industry_name AND mc.keyword = g.keyword AND mc.m = g.m
