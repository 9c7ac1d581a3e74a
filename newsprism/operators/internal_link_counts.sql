-- Distinct other crawled rows linking to each row's long_url.
WITH links AS (
  SELECT DISTINCT s._id AS src, u.link
  FROM scraped_articles s, unnest(s.links) AS u(link)
  WHERE u.link IS NOT NULL
)
SELECT a._id, a.long_url, count(DISTINCT l.src) AS inbound
FROM scraped_articles a
LEFT JOIN links l ON l.link = a.long_url AND l.src <> a._id
WHERE a.long_url IS NOT NULL
GROUP BY a._id, a.long_url
