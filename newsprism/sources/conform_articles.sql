-- The 14 raw article columns in their declared order.
SELECT _id, authors, crawl_time, description, image_links, intro, keywords, links,
       long_url, news_site, published_time, short_url, text, title
FROM scraped_articles
