-- Up to 100 distinct complete articles per (day, industry) by md5('0:' || url).
WITH rows AS (
    SELECT DISTINCT article_title, url, article_text, press, issue_date, industry_name
    FROM classified_articles
    WHERE article_title IS NOT NULL AND url IS NOT NULL AND article_text IS NOT NULL
      AND press IS NOT NULL AND issue_date IS NOT NULL AND industry_name IS NOT NULL
      AND industry_name <> '기타'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY issue_date, industry_name
                                 ORDER BY md5('0:' || url), url, article_title, article_text, press) AS r
    FROM rows
)
SELECT article_title, url, article_text, press, issue_date, industry_name FROM ranked WHERE r <= 100
