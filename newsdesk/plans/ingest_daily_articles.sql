-- One file day's scraped rows, typed.
SELECT article_title, url, article_text, press,
       CASE WHEN regexp_full_match(issue_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime(issue_date, '%Y.%m.%d') AS DATE) END AS issue_date,
       CASE WHEN strpos(url, '=') > 0 THEN split_part(url, '=', 2) END AS section,
       scraped_at
FROM news_articles WHERE starts_with(src_file, '$file_day')
