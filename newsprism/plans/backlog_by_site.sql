-- Pending and blocked articles per site, with the oldest pending crawl.
SELECT news_site,
       count(*) FILTER (WHERE text IS NOT NULL AND length(text) > 15) AS pending,
       count(*) FILTER (WHERE NOT (text IS NOT NULL AND length(text) > 15)) AS blocked,
       min(crawl_time) FILTER (WHERE text IS NOT NULL AND length(text) > 15) AS oldest_crawl
FROM scraped_articles s
WHERE NOT EXISTS (SELECT 1 FROM article_writes w WHERE w._id = s._id)
GROUP BY news_site
