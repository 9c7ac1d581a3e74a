-- Seconds from publication to crawl per site.
SELECT news_site, count(*) AS n_rows, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS avg_lag,
       count(*) FILTER (WHERE lag < 0) AS n_future
FROM (
  SELECT news_site, (epoch_us(crawl_time) - epoch_us(published_time)) / 1e6 AS lag
  FROM scraped_articles
  WHERE crawl_time IS NOT NULL AND published_time IS NOT NULL
)
GROUP BY news_site
