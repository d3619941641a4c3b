-- Place of every keyword in its industry and month.
SELECT industry_name, strftime(issue_date, '%Y-%m') AS reg_month, keyword, count(*) AS keyword_count,
       row_number() OVER (PARTITION BY industry_name, strftime(issue_date, '%Y-%m')
                          ORDER BY count(*) DESC, keyword ASC NULLS LAST) AS month_rank
FROM keyword_articles WHERE issue_date IS NOT NULL
GROUP BY industry_name, strftime(issue_date, '%Y-%m'), keyword
