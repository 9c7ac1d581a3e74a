"""DuckDB SQL stating what the text stages return, used to check them.

DuckDB's RE2 engine has no lookbehind, so sentence boundaries are found word
by word: the text is cut into chunks that each end in one whitespace character,
and a chunk whose last visible character closes a sentence gets its whitespace
replaced by a marker (U+001F) that the text is then split on. Whitespace is
spelled out as a class because RE2's \\s lacks the vertical tab.
"""

WS = r"[ \t\n\x0B\f\r]"
NON_WS = r"[^ \t\n\x0B\f\r]"
TOKEN_RE2 = r"[\p{L}\p{M}\p{N}]+(?:-[\p{L}\p{M}\p{N}]+)*|[^\p{L}\p{M}\p{N}\p{Z} \t\n\x0B\f\r]"

_ELIGIBLE = f"""
eligible AS (
  SELECT * FROM scraped_articles WHERE text IS NOT NULL AND length(text) > 15
)"""

_CHUNKS = f"list_transform(regexp_extract_all(text, '{NON_WS}*{WS}|{NON_WS}+$'), lambda w: {{mark}})"
_GUARD = r"(\w[.]\w[.?]|[A-Z][a-z][.])" + WS + "$"
_SUMMARY_MARK = (
    f"CASE WHEN regexp_matches(w, '[.?]{WS}$') AND NOT regexp_matches(w, '{_GUARD}') "
    "THEN left(w, -1) || chr(31) ELSE w END"
)
_SENTENCE_MARK = (
    f"CASE WHEN (regexp_matches(w, '[.?]{WS}$') AND NOT regexp_matches(w, '{_GUARD}')) "
    f"OR regexp_matches(w, '!{WS}$') OR regexp_matches(w, '[\\n\\r]$') "
    "THEN left(w, -1) || chr(31) ELSE w END"
)

_SUMMARY_PIECES = f"""
summary_split AS (
  SELECT _id, string_split(array_to_string({_CHUNKS.format(mark=_SUMMARY_MARK)}, ''), chr(31)) AS p
  FROM eligible
),
summary_sentences AS (
  SELECT _id, CAST(i - 1 AS INTEGER) AS sent_id, p[i] AS sentence
  FROM (SELECT _id, CASE WHEN len(p) > 0 AND p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS p FROM summary_split),
       range(1, len(p) + 1) AS r(i)
)"""

_SENTENCES = f"""
sentence_split AS (
  SELECT _id, list_filter(
           list_transform(string_split(array_to_string({_CHUNKS.format(mark=_SENTENCE_MARK)}, ''), chr(31)),
                          lambda s: regexp_replace(s, '^{WS}+|{WS}+$', '', 'g')),
           lambda s: s <> '') AS p
  FROM eligible
),
sentences AS (
  SELECT _id, CAST(i - 1 AS INTEGER) AS sent_id, p[i] AS sentence
  FROM sentence_split, range(1, len(p) + 1) AS r(i)
)"""

_TOKENS = f"""
token_lists AS (
  SELECT _id, sent_id, regexp_extract_all(sentence, '{TOKEN_RE2}') AS t FROM sentences
),
tokens AS (
  SELECT _id, sent_id, CAST(i - 1 AS INTEGER) AS pos, t[i] AS token
  FROM token_lists, range(1, len(t) + 1) AS r(i)
)"""

_LEMMAS = r"""
normalized AS (
  SELECT _id, sent_id, pos, regexp_replace(token, '[^\p{L}\p{M}]', '', 'g') AS token FROM tokens
),
cleaned AS (
  SELECT * FROM normalized
  WHERE token <> '' AND lower(token) NOT IN (SELECT lower(word) FROM stop_words)
),
lemma_dict AS (
  SELECT form, min(lemma) AS lemma FROM lemma_forms GROUP BY form
),
lemmas AS (
  SELECT c._id, c.sent_id, c.pos, coalesce(d.lemma, c.token) AS lemma
  FROM cleaned c LEFT JOIN lemma_dict d ON d.form = c.token
)"""

_LEXICON = r"""
lex_fields AS (
  SELECT line_no,
         string_split_regex(regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+') AS f
  FROM lexicon_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
),
lex_forms AS (
  SELECT line_no, CAST(f[2] AS DECIMAL(18, 6)) AS weight,
         list_prepend(split_part(f[1], '|', 1), string_split(coalesce(f[3], ''), ',')) AS terms
  FROM lex_fields
),
lexicon AS (
  SELECT term, arg_max(weight, line_no) AS weight
  FROM lex_forms, unnest(terms) AS u(term)
  WHERE term <> ''
  GROUP BY term
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


SENTENCES_SQL = _with(_ELIGIBLE, _SENTENCES) + "\nSELECT _id, sent_id, sentence FROM sentences"

SUMMARY_SENTENCES_SQL = _with(_ELIGIBLE, _SUMMARY_PIECES) + "\nSELECT _id, sent_id, sentence FROM summary_sentences"

SUMMARY_TOKENS_SQL = _with(_ELIGIBLE, _SUMMARY_PIECES) + f"""
, word_lists AS (
  SELECT _id, sent_id, regexp_extract_all(translate(sentence, ',.!?;-', ''), '{NON_WS}+') AS w FROM summary_sentences
)
SELECT _id, sent_id, CAST(i - 1 AS INTEGER) AS word_pos, w[i] AS word
FROM word_lists, range(1, len(w) + 1) AS r(i)"""

TOKENS_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS) + "\nSELECT _id, sent_id, pos, token FROM tokens"

NORMALIZED_TOKENS_SQL = (
    _with(_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS) + "\nSELECT _id, sent_id, pos, token FROM normalized WHERE token <> ''"
)

REMOVE_STOPWORDS_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS) + "\nSELECT _id, sent_id, pos, token FROM cleaned"

LEMMATIZE_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS) + "\nSELECT _id, sent_id, pos, lemma FROM lemmas"

READ_TIME_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS) + """
SELECT e._id, 0.5 * count(t.token) AS read_time
FROM eligible e LEFT JOIN tokens t ON t._id = e._id
GROUP BY e._id"""

SENTIMENT_SUM_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS, _LEXICON) + """
SELECT e._id, CAST(coalesce(sum(x.weight), 0) AS DECIMAL(38, 6)) AS sentiment_sum
FROM eligible e
LEFT JOIN (SELECT l._id, k.weight FROM lemmas l JOIN lexicon k ON k.term = l.lemma) x ON x._id = e._id
GROUP BY e._id"""

SENTIMENT_SCORE_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS, _LEXICON) + """
SELECT e._id, 5.0 / (1.0 + exp(-CAST(coalesce(sum(x.weight), 0) AS DOUBLE))) AS sentiments
FROM eligible e
LEFT JOIN (SELECT l._id, k.weight FROM lemmas l JOIN lexicon k ON k.term = l.lemma) x ON x._id = e._id
GROUP BY e._id"""

ARTICLE_TEXT_PROFILE_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS, _SUMMARY_PIECES) + """
SELECT e._id, CAST(length(e.text) AS INTEGER) AS n_chars,
       (SELECT count(*) FROM sentences s WHERE s._id = e._id) AS n_sentences,
       (SELECT count(*) FROM tokens t WHERE t._id = e._id) AS n_tokens,
       (SELECT count(*) FROM lemmas l WHERE l._id = e._id) AS n_lemmas,
       (SELECT count(*) FROM summary_sentences m WHERE m._id = e._id) AS n_summary_sentences
FROM eligible e"""

LEMMA_DOCUMENT_FREQUENCY_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS) + """
SELECT lemma, count(DISTINCT _id) AS n_articles, count(*) AS n_occurrences
FROM lemmas GROUP BY lemma"""

LEXICON_COVERAGE_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS, _LEXICON) + """
SELECT e.news_site, count(l.lemma) AS n_lemmas, count(k.term) AS n_known,
       CASE WHEN count(l.lemma) > 0 THEN count(k.term) / count(l.lemma) END AS share
FROM eligible e
LEFT JOIN lemmas l ON l._id = e._id
LEFT JOIN lexicon k ON k.term = l.lemma
GROUP BY e.news_site"""

SITE_SENTIMENT_READING_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS, _LEMMAS, _LEXICON) + """
, sums AS (
  SELECT e._id, coalesce(sum(k.weight), 0) AS s
  FROM eligible e LEFT JOIN lemmas l ON l._id = e._id LEFT JOIN lexicon k ON k.term = l.lemma
  GROUP BY e._id
), counts AS (
  SELECT e._id, count(t.token) AS n FROM eligible e LEFT JOIN tokens t ON t._id = e._id GROUP BY e._id
)
SELECT e.news_site, count(*) AS n_articles,
       avg(5.0 / (1.0 + exp(-CAST(s.s AS DOUBLE)))) AS avg_sentiment,
       avg(0.5 * c.n) AS avg_read_time
FROM eligible e JOIN sums s ON s._id = e._id JOIN counts c ON c._id = e._id
GROUP BY e.news_site"""

COPIED_TEXT_ORIGINS_SQL = _with(_ELIGIBLE, _SENTENCES, _TOKENS) + """
, dated AS (
    SELECT _id, news_site, crawl_time FROM scraped_articles
    WHERE length(text) > 15 AND news_site IS NOT NULL AND crawl_time IS NOT NULL
), passages AS (
    SELECT DISTINCT _id, news_site, crawl_time, sentence
    FROM dated JOIN sentences USING (_id)
    JOIN (SELECT _id, sent_id FROM tokens GROUP BY ALL HAVING count(*) >= 10) USING (_id, sent_id)
), origins AS (
    SELECT *, first_value(news_site) OVER (PARTITION BY sentence ORDER BY crawl_time, _id) AS origin FROM passages
), sources AS (
    SELECT _id, origin, count(*) AS n FROM origins WHERE origin <> news_site GROUP BY ALL
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY _id) AS n_copied, row_number() OVER (PARTITION BY _id ORDER BY n DESC, origin) AS place
    FROM sources
), sizes AS (
    SELECT _id, count(*) AS n_passages FROM passages GROUP BY _id
)
SELECT d._id, d.news_site, coalesce(n_passages, 0)::BIGINT, coalesce(n_copied, 0)::BIGINT, origin
FROM dated d LEFT JOIN sizes USING (_id) LEFT JOIN (FROM ranked WHERE place = 1) r ON r._id = d._id"""
