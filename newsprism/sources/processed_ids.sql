-- Distinct ids the store holds.
SELECT DISTINCT _id FROM article_writes
