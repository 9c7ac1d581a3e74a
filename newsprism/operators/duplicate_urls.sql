-- URLs that two or more crawled rows share.
SELECT long_url, count(*) AS n_ids, list_sort(list(_id)) AS ids,
       min(crawl_time) AS first_crawl, max(crawl_time) AS last_crawl
FROM scraped_articles
WHERE long_url IS NOT NULL
GROUP BY long_url
HAVING count(*) >= 2
