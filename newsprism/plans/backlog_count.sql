-- Eligible pending articles, and pending ones that will never qualify.
SELECT count(*) FILTER (WHERE text IS NOT NULL AND length(text) > 15) AS pending,
       count(*) FILTER (WHERE NOT (text IS NOT NULL AND length(text) > 15)) AS ineligible_pending
FROM scraped_articles s
WHERE NOT EXISTS (SELECT 1 FROM article_writes w WHERE w._id = s._id)
