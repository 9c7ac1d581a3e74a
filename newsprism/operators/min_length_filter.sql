-- Eligible crawled articles: text not null and longer than 15 code points.
SELECT _id, news_site, text, CAST(length(text) AS INTEGER) AS n_chars
FROM scraped_articles
WHERE text IS NOT NULL AND length(text) > 15
