-- Crawled articles whose _id the store has never seen.
SELECT _id, long_url, news_site, crawl_time
FROM scraped_articles s
WHERE NOT EXISTS (SELECT 1 FROM article_writes w WHERE w._id = s._id)
