-- URLs whose crawls carry two or more distinct texts, and the latest crawl's id.
SELECT long_url, count(*) AS n_ids, count(DISTINCT text) AS n_texts,
       first(_id ORDER BY crawl_time DESC NULLS LAST, _id DESC) AS latest_id
FROM scraped_articles
WHERE long_url IS NOT NULL AND text IS NOT NULL
GROUP BY long_url
HAVING count(DISTINCT text) >= 2
