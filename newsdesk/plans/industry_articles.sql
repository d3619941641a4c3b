-- The day before $as_of: complete classified rows outside the catch-all industry.
SELECT industry_name, url, issue_date, article_title, press FROM classified_articles
WHERE issue_date = CAST(DATE '$as_of' - INTERVAL 1 DAY AS DATE)
  AND article_title IS NOT NULL AND url IS NOT NULL AND article_text IS NOT NULL
  AND press IS NOT NULL AND industry_name IS NOT NULL AND industry_name <> '기타'
