-- Rows per industry, keyword and month over all dated history.
SELECT industry_name, keyword, strftime(issue_date, '%Y-%m') AS reg_month, count(*) AS keyword_count
FROM keyword_articles WHERE issue_date IS NOT NULL
GROUP BY ALL
