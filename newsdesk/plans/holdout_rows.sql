-- All but the first floor(0.8 * n) rows of every class in md5('0:' || news_text) order.
WITH usable AS (
    SELECT news_text, induty_code FROM training_texts
    WHERE news_text IS NOT NULL AND induty_code BETWEEN 0 AND 7
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY induty_code ORDER BY md5('0:' || news_text), news_text) AS r,
           count(*) OVER (PARTITION BY induty_code) AS n
    FROM usable
)
SELECT news_text, induty_code FROM ranked WHERE r > floor(n * 0.8)
