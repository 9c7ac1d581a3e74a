-- Per _id and field, the latest supplied value (writes ordered by written_at, then batch_id).
SELECT _id,
  arg_max(long_url, {'w': written_at, 'b': batch_id}) FILTER (WHERE long_url IS NOT NULL) AS long_url,
  arg_max(news_site, {'w': written_at, 'b': batch_id}) FILTER (WHERE news_site IS NOT NULL) AS news_site,
  arg_max(title, {'w': written_at, 'b': batch_id}) FILTER (WHERE title IS NOT NULL) AS title,
  arg_max(intro, {'w': written_at, 'b': batch_id}) FILTER (WHERE intro IS NOT NULL) AS intro,
  arg_max(description, {'w': written_at, 'b': batch_id}) FILTER (WHERE description IS NOT NULL) AS description,
  arg_max(entities, {'w': written_at, 'b': batch_id}) FILTER (WHERE entities IS NOT NULL) AS entities,
  arg_max(sentiments, {'w': written_at, 'b': batch_id}) FILTER (WHERE sentiments IS NOT NULL) AS sentiments,
  arg_max(keywords_extracted, {'w': written_at, 'b': batch_id}) FILTER (WHERE keywords_extracted IS NOT NULL) AS keywords_extracted,
  arg_max(read_time, {'w': written_at, 'b': batch_id}) FILTER (WHERE read_time IS NOT NULL) AS read_time,
  arg_max(departments, {'w': written_at, 'b': batch_id}) FILTER (WHERE departments IS NOT NULL) AS departments,
  arg_max(textsum, {'w': written_at, 'b': batch_id}) FILTER (WHERE textsum IS NOT NULL) AS textsum,
  max(written_at) AS last_written_at
FROM article_writes
GROUP BY _id
