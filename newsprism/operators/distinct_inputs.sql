-- One row per distinct (long_url, text, keywords); nulls group together.
SELECT long_url, text, keywords, count(*) AS n_ids, min(_id) AS first_id
FROM scraped_articles
GROUP BY long_url, text, keywords
