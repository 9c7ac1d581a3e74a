-- Stored ids that no crawled article carries.
SELECT _id, count(*) AS n_writes, max(written_at) AS last_written_at
FROM article_writes w
WHERE NOT EXISTS (SELECT 1 FROM scraped_articles s WHERE s._id = w._id)
GROUP BY _id
