-- Zero-filled counts over the 12 complete months before $as_of's month for
-- every (industry, keyword) pair of the trending report of $as_of.
WITH counts AS (
    SELECT industry_name, keyword, count(*) AS keyword_count
    FROM keyword_articles
    WHERE issue_date BETWEEN CAST(DATE '$as_of' - INTERVAL 1 MONTH AS DATE)
                         AND CAST(DATE '$as_of' - INTERVAL 1 DAY AS DATE)
    GROUP BY industry_name, keyword
), pairs AS (
    SELECT industry_name, keyword FROM (
        SELECT *, row_number() OVER (PARTITION BY industry_name
                                     ORDER BY keyword_count DESC, keyword ASC NULLS LAST) AS r
        FROM counts) WHERE r <= 20
), months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', DATE '$as_of') - INTERVAL 12 MONTH,
                                       date_trunc('month', DATE '$as_of') - INTERVAL 1 MONTH,
                                       INTERVAL 1 MONTH)) AS DATE) AS m
), mc AS (
    SELECT industry_name, keyword, date_trunc('month', issue_date) AS m, count(*) AS c
    FROM keyword_articles WHERE issue_date IS NOT NULL
    GROUP BY ALL
)
SELECT p.keyword, strftime(months.m, '%Y-%m') AS reg_month, p.industry_name,
       coalesce(mc.c, 0) AS keyword_count,
       strftime(DATE '$as_of' - INTERVAL 1 DAY, '%Y-%m-%d') AS input_date
FROM pairs p CROSS JOIN months
LEFT JOIN mc ON mc.industry_name = p.industry_name AND mc.keyword = p.keyword AND mc.m = months.m
