-- One row per exact (title, text) after blocklists and the null drop; the
-- smallest (issue_date, url, press) survives.
WITH typed AS (
    SELECT article_title, url, article_text, press,
           CASE WHEN regexp_full_match(issue_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
                THEN CAST(try_strptime(issue_date, '%Y.%m.%d') AS DATE) END AS issue_date
    FROM news_articles
), kept AS (
    SELECT * FROM typed
    WHERE article_title IS NOT NULL
      AND NOT (article_title LIKE '%[부고]%' OR article_title LIKE '%[인사]%'
               OR article_title LIKE '%[포토]%' OR article_title LIKE '%[%날씨%]%'
               OR article_title LIKE '%[%시황%]%' OR article_title LIKE '%[%칼럼%]%'
               OR article_title LIKE '%[사설]%' OR article_title LIKE '%[%마감%]%'
               OR article_title LIKE '%【속보】%' OR article_title LIKE '%오늘의 운세%'
               OR article_title LIKE '%[게시판]%')
      AND press IS NOT NULL AND press NOT IN ('건강누리신문', '바른의학일보')
      AND url IS NOT NULL AND article_text IS NOT NULL AND issue_date IS NOT NULL
), best AS (
    SELECT article_title, article_text, min({'d': issue_date, 'u': url, 'p': press}) AS b
    FROM kept GROUP BY article_title, article_text
)
SELECT article_title, b.u AS url, article_text, b.p AS press, b.d AS issue_date FROM best
