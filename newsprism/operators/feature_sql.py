"""DuckDB SQL stating what keyword extraction, classification, summaries and the
reports built on them return, used to check the Spark jobs.

Keyword neighbours here come from lag/lead windows and distinct counts, an
independent formulation of the statistics the Spark job derives from sorted
per-article lemma arrays.
"""

from newsprism.operators.text_sql import (
    NON_WS,
    _ELIGIBLE,
    _LEMMAS,
    _LEXICON,
    _SENTENCES,
    _SUMMARY_PIECES,
    _TOKENS,
    _with,
)

_KEYWORDS = r"""
occ AS (
  SELECT _id, sent_id, pos, lemma, lower(lemma) AS term,
         lower(lag(lemma) OVER w) AS lft, lower(lead(lemma) OVER w) AS rgt
  FROM lemmas
  WINDOW w AS (PARTITION BY _id, sent_id ORDER BY pos)
),
term_sents AS (
  SELECT _id, term, quantile_cont(sent_id, 0.5) AS med, count(*) AS n_sent
  FROM (SELECT DISTINCT _id, term, sent_id FROM occ)
  GROUP BY _id, term
),
stats AS (
  SELECT _id, term, count(*) AS tf,
         count(*) FILTER (WHERE length(regexp_replace(lemma, '[^\p{L}]', '', 'g')) >= 2
                          AND NOT regexp_matches(lemma, '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]')) AS n_caps,
         count(*) FILTER (WHERE pos > 0 AND regexp_matches(left(lemma, 1), '^\p{Lu}$')) AS n_capd,
         count(lft) AS n_left, count(DISTINCT lft) AS d_left,
         count(rgt) AS n_right, count(DISTINCT rgt) AS d_right,
         count(*) FILTER (WHERE lft IS NULL) AS n_opened
  FROM occ GROUP BY _id, term
),
art AS (
  SELECT _id, avg(tf) AS mean_tf, stddev_pop(tf) AS sd_tf, max(tf) AS max_tf, sum(n_opened) AS n_lemma_sents
  FROM stats GROUP BY _id
),
parts AS (
  SELECT s._id, s.term, s.tf,
         greatest(s.n_caps, s.n_capd) / (1 + ln(s.tf)) AS casing,
         ln(ln(3 + t.med)) AS position,
         s.tf / (a.mean_tf + a.sd_tf) AS frequency,
         1 + ((CASE WHEN s.n_left > 0 THEN s.d_left / s.n_left ELSE 0 END)
              + (CASE WHEN s.n_right > 0 THEN s.d_right / s.n_right ELSE 0 END)) * s.tf / a.max_tf AS rel,
         t.n_sent / a.n_lemma_sents AS spread
  FROM stats s JOIN term_sents t USING (_id, term) JOIN art a USING (_id)
),
scored AS (
  SELECT _id, term, tf, rel * position / (casing + frequency / rel + spread / rel) AS s FROM parts
),
keywords AS (
  SELECT _id, CAST(rank AS INTEGER) AS rank, term, score FROM (
    SELECT _id, term, s / (tf * (1 + s)) AS score,
           row_number() OVER (PARTITION BY _id ORDER BY round(s / (tf * (1 + s)), 9), term) AS rank
    FROM scored)
  WHERE rank <= 5
),
keyword_lists AS (
  SELECT _id, list(term ORDER BY rank) AS kw FROM keywords GROUP BY _id
)"""

_TAXONOMY = """
taxonomy AS (
  SELECT DISTINCT d.key AS department, json_extract_string(t.value, '$') AS term
  FROM taxonomy_json, json_each(body) AS d, json_each(d.value) AS t
  WHERE json_extract_string(t.value, '$') IS NOT NULL
),
by_author AS (
  SELECT e._id, coalesce((
    SELECT list_sort(list(DISTINCT x.department)) FROM taxonomy x
    WHERE list_contains(e.keywords, x.term)), []) AS departments
  FROM eligible e WHERE e.keywords IS NOT NULL
),
by_extracted AS (
  SELECT e._id, coalesce((
    SELECT list_sort(list(DISTINCT x.department)) FROM taxonomy x, keywords k
    WHERE k._id = e._id AND lower(x.term) = k.term), []) AS departments
  FROM eligible e
),
classified AS (
  SELECT e._id, CASE WHEN e.keywords IS NOT NULL THEN a.departments ELSE x.departments END AS departments
  FROM eligible e LEFT JOIN by_author a USING (_id) JOIN by_extracted x USING (_id)
),
article_departments AS (
  SELECT _id, unnest(departments) AS department FROM classified
)"""

_HITS = f"""
hits AS (
  SELECT m._id, m.sent_id, m.sentence,
         CAST(len(list_filter(regexp_extract_all(translate(m.sentence, ',.!?;-', ''), '{NON_WS}+'),
                              lambda w: list_contains(coalesce(k.kw, []), lower(w)))) AS INTEGER) AS hits
  FROM summary_sentences m LEFT JOIN keyword_lists k USING (_id)
),
top3 AS (
  SELECT * FROM (
    SELECT _id, CAST(row_number() OVER (PARTITION BY _id ORDER BY hits DESC, sent_id) AS INTEGER) AS rank,
           sent_id, hits, sentence
    FROM hits WHERE hits > 0)
  WHERE rank <= 3
),
summaries AS (
  SELECT e._id, coalesce((SELECT string_agg(t.sentence, ' ' ORDER BY t.rank) FROM top3 t WHERE t._id = e._id), '') AS textsum
  FROM eligible e
)"""

_SCORES = """
scores AS (
  SELECT e._id, e.news_site, e.title, e.authors, e.crawl_time,
         5.0 / (1.0 + exp(-CAST(coalesce(sum(k.weight), 0) AS DOUBLE))) AS sentiments
  FROM eligible e LEFT JOIN lemmas l ON l._id = e._id LEFT JOIN lexicon k ON k.term = l.lemma
  GROUP BY e._id, e.news_site, e.title, e.authors, e.crawl_time
)"""

_BASE = (_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS)
_WEEK = "CAST(date_trunc('week', timezone('UTC', {c})) AS DATE)"

EXTRACT_KEYWORDS_SQL = _with(*_BASE, _KEYWORDS) + "\nSELECT _id, rank, term, score FROM keywords"

DEPARTMENTS_BY_AUTHOR_SQL = _with(*_BASE, _KEYWORDS, _TAXONOMY) + "\nSELECT _id, departments FROM by_author"

DEPARTMENTS_BY_EXTRACTED_SQL = _with(*_BASE, _KEYWORDS, _TAXONOMY) + "\nSELECT _id, departments FROM by_extracted"

CLASSIFY_DEPARTMENTS_SQL = _with(*_BASE, _KEYWORDS, _TAXONOMY) + "\nSELECT _id, departments FROM classified"

SENTENCE_KEYWORD_HITS_SQL = (
    _with(*_BASE, _KEYWORDS, _SUMMARY_PIECES, _HITS) + "\nSELECT _id, sent_id, hits FROM hits"
)

TOP_SENTENCES_SQL = (
    _with(*_BASE, _KEYWORDS, _SUMMARY_PIECES, _HITS) + "\nSELECT _id, rank, sent_id, hits, sentence FROM top3"
)

SUMMARIZE_SQL = _with(*_BASE, _KEYWORDS, _SUMMARY_PIECES, _HITS) + "\nSELECT _id, textsum FROM summaries"

SUMMARY_COVERAGE_SQL = _with(*_BASE, _KEYWORDS, _SUMMARY_PIECES, _HITS) + """
SELECT e.news_site, count(*) AS n_articles, count(*) FILTER (WHERE s.textsum = '') AS n_empty,
       count(*) FILTER (WHERE s.textsum = '') / count(*) AS share
FROM eligible e JOIN summaries s USING (_id)
GROUP BY e.news_site"""

SENTIMENT_BY_DEPARTMENT_SQL = _with(*_BASE, _LEXICON, _KEYWORDS, _TAXONOMY, _SCORES) + """
SELECT d.department, count(*) AS n_articles, avg(s.sentiments) AS avg_sentiment
FROM article_departments d JOIN scores s USING (_id)
GROUP BY d.department"""

DEPARTMENT_DAILY_COUNTS_SQL = _with(*_BASE, _KEYWORDS, _TAXONOMY) + """
SELECT d.department, CAST(timezone('UTC', e.published_time) AS DATE) AS day, count(*) AS n_articles
FROM article_departments d JOIN eligible e USING (_id)
GROUP BY d.department, day"""

SITE_DEPARTMENT_SHARE_SQL = _with(*_BASE, _KEYWORDS, _TAXONOMY) + """
, totals AS (SELECT news_site, count(*) AS n FROM eligible GROUP BY news_site)
SELECT e.news_site, d.department, count(*) AS n_articles, count(*) / max(t.n) AS share
FROM article_departments d JOIN eligible e USING (_id) JOIN totals t ON t.news_site IS NOT DISTINCT FROM e.news_site
GROUP BY e.news_site, d.department"""

TOP_KEYWORDS_PER_DEPARTMENT_SQL = _with(*_BASE, _KEYWORDS, _TAXONOMY) + """
, counts AS (
  SELECT d.department, k.term, count(*) AS n_articles
  FROM article_departments d JOIN keywords k USING (_id)
  GROUP BY d.department, k.term
)
SELECT department, CAST(rank AS INTEGER) AS rank, term, n_articles FROM (
  SELECT *, row_number() OVER (PARTITION BY department ORDER BY n_articles DESC, term) AS rank FROM counts)
WHERE rank <= 10"""

KEYWORD_TRENDS_WEEKLY_SQL = _with(*_BASE, _KEYWORDS) + f"""
, counts AS (
  SELECT {_WEEK.format(c="e.crawl_time")} AS week, k.term, count(*) AS n_articles
  FROM keywords k JOIN eligible e USING (_id)
  WHERE e.crawl_time IS NOT NULL
  GROUP BY week, k.term
)
SELECT week, CAST(rank AS INTEGER) AS rank, term, n_articles FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_articles DESC, term) AS rank FROM counts)
WHERE rank <= 10"""

UNMATCHED_AUTHOR_KEYWORDS_SQL = _with(_ELIGIBLE) + """
, taxonomy AS (
  SELECT DISTINCT json_extract_string(t.value, '$') AS term
  FROM taxonomy_json, json_each(body) AS d, json_each(d.value) AS t
), listed AS (
  SELECT DISTINCT _id, k AS keyword FROM (SELECT _id, unnest(keywords) AS k FROM eligible) WHERE k IS NOT NULL
)
SELECT keyword, count(*) AS n_articles FROM listed
WHERE keyword NOT IN (SELECT term FROM taxonomy WHERE term IS NOT NULL)
GROUP BY keyword"""

DEPARTMENT_SOURCE_AGREEMENT_SQL = _with(*_BASE, _KEYWORDS, _TAXONOMY) + """
SELECT a._id, CAST(len(a.departments) AS INTEGER) AS n_author, CAST(len(x.departments) AS INTEGER) AS n_extracted,
       CAST(len(list_intersect(a.departments, x.departments)) AS INTEGER) AS n_common
FROM by_author a JOIN by_extracted x USING (_id)"""

KEYWORD_AGREEMENT_SQL = _with(*_BASE, _KEYWORDS) + """
, author AS (
  SELECT _id, list_distinct(list_transform(list_filter(keywords, lambda k: k IS NOT NULL), lambda k: lower(k))) AS a
  FROM eligible WHERE keywords IS NOT NULL
)
SELECT a._id, CAST(len(a.a) AS INTEGER) AS n_author, CAST(len(coalesce(k.kw, [])) AS INTEGER) AS n_extracted,
       CAST(len(list_filter(coalesce(k.kw, []), lambda t: list_contains(a.a, t))) AS INTEGER) AS n_shared
FROM author a LEFT JOIN keyword_lists k USING (_id)
WHERE len(a.a) > 0"""

DEPARTMENT_COOCCURRENCE_SQL = _with(*_BASE, _KEYWORDS, _TAXONOMY) + """
SELECT a.department AS department_a, b.department AS department_b, count(*) AS n_articles
FROM article_departments a JOIN article_departments b ON a._id = b._id AND a.department < b.department
GROUP BY a.department, b.department"""

KEYWORD_COOCCURRENCE_SQL = _with(*_BASE, _KEYWORDS) + """
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_articles
FROM keywords a JOIN keywords b ON a._id = b._id AND a.term < b.term
GROUP BY a.term, b.term"""

AUTHOR_ARTICLE_COUNTS_SQL = _with(*_BASE, _LEXICON, _SCORES) + """
, counts AS (
  SELECT e._id, 0.5 * count(t.token) AS read_time FROM eligible e LEFT JOIN tokens t USING (_id) GROUP BY e._id
), authors AS (
  SELECT DISTINCT _id, a AS author FROM (SELECT _id, unnest(authors) AS a FROM eligible) WHERE a IS NOT NULL
)
SELECT a.author, count(*) AS n_articles, avg(s.sentiments) AS avg_sentiment, avg(c.read_time) AS avg_read_time
FROM authors a JOIN scores s USING (_id) JOIN counts c USING (_id)
GROUP BY a.author"""

MOST_NEGATIVE_ARTICLES_SQL = _with(*_BASE, _LEXICON, _SCORES) + """
SELECT news_site, CAST(rank AS INTEGER) AS rank, _id, sentiments, title FROM (
  SELECT *, row_number() OVER (PARTITION BY news_site ORDER BY sentiments, _id) AS rank FROM scores)
WHERE rank <= 5"""


_ENTITIES = """
gaz AS (
  SELECT DISTINCT phrase, label, string_split(phrase, ' ') AS words FROM gazetteer
),
entity_matches AS (
  SELECT tl._id, tl.sent_id, CAST(r.i - 1 AS INTEGER) AS pos, len(g.words) AS n, g.phrase AS entity, g.label
  FROM token_lists tl, range(1, len(tl.t) + 1) AS r(i), gaz g
  WHERE tl.t[r.i] = g.words[1] AND tl.t[r.i:r.i + len(g.words) - 1] = g.words
),
spans AS (
  SELECT DISTINCT _id, sent_id, pos, n FROM entity_matches
),
kept_spans AS (
  SELECT s.* FROM spans s
  WHERE NOT EXISTS (
    SELECT 1 FROM spans o
    WHERE o._id = s._id AND o.sent_id = s.sent_id AND o.pos <= s.pos AND o.pos + o.n >= s.pos + s.n
      AND (o.pos <> s.pos OR o.n <> s.n))
),
entities AS (
  SELECT DISTINCT m._id, m.sent_id, m.pos, m.entity, m.label
  FROM entity_matches m JOIN kept_spans k USING (_id, sent_id, pos, n)
),
entity_lists AS (
  SELECT _id, list(entity ORDER BY sent_id, pos) AS entities
  FROM (SELECT DISTINCT _id, sent_id, pos, entity FROM entities) GROUP BY _id
)"""

_ENRICHED = """
lemma_lists AS (
  SELECT _id, list(lemma ORDER BY sent_id, pos) AS lemmatizer FROM lemmas GROUP BY _id
),
token_counts AS (
  SELECT _id, count(*) AS n FROM tokens GROUP BY _id
),
enriched AS (
  SELECT e._id, e.text, coalesce(en.entities, []) AS entities, coalesce(ll.lemmatizer, []) AS lemmatizer,
         s.sentiments, coalesce(k.kw, []) AS keywords_extracted, e.authors, e.crawl_time, e.long_url,
         e.short_url, e.news_site, e.title, e.description, e.intro, e.keywords, e.published_time,
         e.image_links, e.links, 0.5 * coalesce(tc.n, 0) AS read_time, c.departments, m.textsum
  FROM eligible e
  JOIN scores s USING (_id)
  JOIN classified c USING (_id)
  JOIN summaries m USING (_id)
  LEFT JOIN entity_lists en USING (_id)
  LEFT JOIN lemma_lists ll USING (_id)
  LEFT JOIN keyword_lists k USING (_id)
  LEFT JOIN token_counts tc USING (_id)
)"""

_ALL = (*_BASE, _LEXICON, _KEYWORDS, _TAXONOMY, _SUMMARY_PIECES, _HITS, _SCORES, _ENTITIES, _ENRICHED)

EXTRACT_ENTITIES_SQL = _with(*_BASE, _ENTITIES) + "\nSELECT _id, sent_id, pos, entity, label FROM entities"

TOP_ENTITIES_PER_SITE_SQL = _with(*_BASE, _ENTITIES) + """
, counts AS (
  SELECT e.news_site, x.entity, count(*) AS n_articles
  FROM (SELECT DISTINCT _id, entity FROM entities) x JOIN eligible e USING (_id)
  GROUP BY e.news_site, x.entity
)
SELECT news_site, CAST(rank AS INTEGER) AS rank, entity, n_articles FROM (
  SELECT *, row_number() OVER (PARTITION BY news_site ORDER BY n_articles DESC, entity) AS rank FROM counts)
WHERE rank <= 10"""

ENTITY_SENTIMENT_SQL = _with(*_BASE, _LEXICON, _SCORES, _ENTITIES) + """
SELECT x.entity, x.label, count(*) AS n_articles, avg(s.sentiments) AS avg_sentiment
FROM (SELECT DISTINCT _id, entity, label FROM entities) x JOIN scores s USING (_id)
GROUP BY x.entity, x.label"""

ENTITY_WEEKLY_COUNTS_SQL = _with(*_BASE, _ENTITIES) + f"""
SELECT x.entity, {_WEEK.format(c="e.crawl_time")} AS week, count(*) AS n_articles
FROM (SELECT DISTINCT _id, entity FROM entities) x JOIN eligible e USING (_id)
WHERE e.crawl_time IS NOT NULL
GROUP BY x.entity, week"""

ENRICH_ARTICLES_SQL = _with(*_ALL) + "\nSELECT * FROM enriched"

OUTPUT_PROJECTION_SQL = _with(*_ALL) + """
SELECT _id, text, entities, lemmatizer, sentiments AS sentimens, keywords_extracted, authors, crawl_time,
       long_url, short_url, news_site, title, description, intro, keywords, published_time, image_links,
       links, read_time, departments AS department, textsum AS textSum
FROM enriched"""

ATTACH_FEATURES_SQL = _with(*_ALL) + "\nSELECT _id, long_url, sentiments, read_time, departments, textsum FROM enriched"

PREPROCESS_SQL = _with(*_ALL) + """
SELECT e._id, coalesce(tc.n, 0) AS token_count, x.lemmatizer, x.keywords_extracted, x.entities
FROM enriched x JOIN eligible e USING (_id) LEFT JOIN token_counts tc USING (_id)"""

AUTHOR_DEPARTMENT_PROFILE_SQL = _with(*_BASE, _KEYWORDS, _TAXONOMY) + """
, authors AS (
  SELECT DISTINCT _id, a AS author FROM (SELECT _id, unnest(authors) AS a FROM eligible) WHERE a IS NOT NULL
), totals AS (
  SELECT author, count(*) AS n FROM authors GROUP BY author
)
SELECT a.author, d.department, count(*) AS n_articles, count(*) / max(t.n) AS share
FROM authors a JOIN article_departments d USING (_id) JOIN totals t USING (author)
GROUP BY a.author, d.department"""
