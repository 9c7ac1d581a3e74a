-- Crawled articles that can never be enriched, with the reason.
SELECT _id, news_site,
       CASE WHEN text IS NULL THEN 'null_text' ELSE 'too_short' END AS reason,
       CAST(length(text) AS INTEGER) AS n_chars
FROM scraped_articles
WHERE text IS NULL OR length(text) <= 15
