-- The daily feed for every day of 2021-2022.
SELECT industry_name, url, issue_date, article_title, press FROM classified_articles
WHERE issue_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
  AND article_title IS NOT NULL AND url IS NOT NULL AND article_text IS NOT NULL
  AND press IS NOT NULL AND industry_name IS NOT NULL AND industry_name <> '기타'
