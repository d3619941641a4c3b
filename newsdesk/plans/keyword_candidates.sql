-- Distinct lower-cased word tokens of each URL's bodies, stop words removed; 'none' if nothing is left.
WITH rows AS (
    SELECT url, article_text FROM classified_articles WHERE url IS NOT NULL AND article_text IS NOT NULL
), toks AS (
    SELECT url, unnest(regexp_extract_all(article_text, '[\p{L}\p{Nd}_]+')) AS tok FROM rows
), found AS (
    SELECT DISTINCT url, lower(tok) AS candidate FROM toks
    WHERE tok NOT IN ('기자', '뉴스', '오전', '오후', '서울', '한국') AND length(lower(tok)) >= 2
)
SELECT url, candidate FROM found
UNION ALL
SELECT DISTINCT url, 'none' AS candidate FROM rows WHERE url NOT IN (SELECT url FROM found)
