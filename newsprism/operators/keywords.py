"""Single-word keyword extraction in the manner of YAKE (Campos et al., 2020).

Every statistic is per article, so an article's lemmas stay in its row, as an array,
and are counted there with NumPy, many articles at a time. Nothing is shuffled or sorted.

With term = lower(lemma) and tf its count in the article:

    casing      = max(all-caps count, capitalised count at pos > 0) / (1 + ln tf)
    position    = ln(ln(3 + median of the distinct sentence ids holding the term))
    frequency   = tf / (mean tf + population stddev of tf)
    relatedness = 1 + (DL + DR) * tf / max tf
    spread      = sentences holding the term / sentences holding any lemma
    S           = relatedness * position / (casing + frequency/relatedness + spread/relatedness)
    score       = S / (tf * (1 + S))        (lower is better)

DL (DR) is distinct left (right) neighbours over neighbour occurrences, 0 when
the term never has one; a neighbour is the adjacent lemma row in the sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Number of keywords kept per article.
TOP_KEYWORDS = 5
# Scores are rounded to this many decimals before ranking, so that last-bit
# differences between engines cannot swap ranks; ties then go to the term.
SCORE_DECIMALS = 9
ARTICLES_AT_ONCE = 256

_FOUND = T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("score", T.DoubleType())]))


def occurrences_from_rows(lemmas: DataFrame) -> DataFrame:
    """(_id, lemma_rows) from lemma rows: per article its (sent_id, pos, lemma) structs by position."""
    return lemmas.groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("sent_id", "pos", "lemma"))).alias("lemma_rows"))


def with_keywords(articles: DataFrame, top: int = TOP_KEYWORDS) -> DataFrame:
    """`articles`, which have lemma_rows, with `found`: their best `top` (term, score), best first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ARTICLES_AT_ONCE):
                part = batch.slice(at, ARTICLES_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns, best_terms(part["lemma_rows"], top)], [*part.schema.names, "found"])

    return articles.mapInArrow(run, T.StructType([*articles.schema.fields, T.StructField("found", _FOUND)]))


def keyword_rows(found: DataFrame) -> DataFrame:
    """(_id, rank, term, score), rank from 1, from (_id, found)."""
    return found.select("_id", F.posexplode("found").alias("at", "k")).select("_id", (F.col("at") + 1).alias("rank"), "k.term", "k.score")


def extract_keywords(lemma_arrays: DataFrame, top: int = TOP_KEYWORDS) -> DataFrame:
    """Best `top` terms per article: (_id, rank, term, score), rank from 1, from (_id, lemma_rows)."""
    return keyword_rows(with_keywords(lemma_arrays, top))


def _all_caps(lemma: str) -> bool:
    """Two or more letters, all of them upper case."""
    letters = 0
    for c in lemma:
        kind = category(c)
        if kind[0] == "L":
            if kind != "Lu":
                return False
            letters += 1
    return letters >= 2


def _unique(values: np.ndarray) -> np.ndarray:
    """The different values in order. Sorting integers takes far less time than the hash table of `np.unique`."""
    ordered = np.sort(values)
    return ordered[np.diff(ordered, prepend=-1) != 0]


def _distinct(group: np.ndarray, value: np.ndarray, n_groups: int) -> np.ndarray:
    """How many different values each group has."""
    width = int(value.max(initial=0)) + 1
    return np.bincount(_unique(group * width + value) // width, minlength=n_groups)


def best_terms(lemma_rows: pa.ListArray, top: int) -> pa.ListArray:
    """The best terms of each article, as the module's formulas rank them."""
    rows, lengths = lemma_rows.flatten(), lemma_rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    article = np.repeat(np.arange(len(lengths)), lengths)
    sent_id, pos = (rows.field(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in ("sent_id", "pos"))
    encoded = rows.field("lemma").dictionary_encode()
    code, lemmas = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()
    terms = sorted({lemma.lower() for lemma in lemmas})
    place = {term: i for i, term in enumerate(terms)}
    term = np.array([place[lemma.lower()] for lemma in lemmas], np.int64)[code]
    caps = np.array([_all_caps(lemma) for lemma in lemmas], bool)[code]
    capitalised = np.array([category(lemma[:1] or " ") == "Lu" for lemma in lemmas], bool)[code] & (pos > 0)

    # one group for each article and term, in that order
    groups, group, tf = np.unique(article * (len(terms) + 1) + term, return_inverse=True, return_counts=True)
    owner, n = groups // (len(terms) + 1), len(groups)
    joined = (article[1:] == article[:-1]) & (sent_id[1:] == sent_id[:-1])
    after, before = np.flatnonzero(joined) + 1, np.flatnonzero(joined)
    sides = 0.0
    for here, there in ((after, before), (before, after)):
        sides = sides + _distinct(group[here], term[there], n) / np.maximum(np.bincount(group[here], minlength=n), 1)

    width = int(sent_id.max(initial=0)) + 1
    held = _unique(group * width + sent_id)
    m = np.bincount(held // width, minlength=n)
    first = np.cumsum(m) - m
    median = (held[first + (m - 1) // 2] % width + held[first + m // 2] % width) / 2.0

    def total(x: np.ndarray) -> np.ndarray:
        return np.bincount(owner, x, minlength=len(lengths))

    n_terms = np.maximum(total(np.ones(n)), 1)
    mean = total(tf) / n_terms
    deviation = np.sqrt(total((tf - mean[owner]) ** 2) / n_terms)
    most = np.zeros(len(lengths))
    np.maximum.at(most, owner, tf)
    n_sentences = _distinct(article, sent_id, len(lengths))

    casing = np.maximum(np.bincount(group, caps, minlength=n), np.bincount(group, capitalised, minlength=n)) / (1.0 + np.log(tf))
    relatedness = 1.0 + sides * tf / most[owner]
    frequency, spread = tf / (mean + deviation)[owner], m / n_sentences[owner]
    s = relatedness * np.log(np.log(3.0 + median)) / (casing + frequency / relatedness + spread / relatedness)
    score = s / (tf * (1.0 + s))

    order = np.lexsort((groups, np.round(score, SCORE_DECIMALS), owner))
    per_article = np.bincount(owner, minlength=len(lengths))
    rank = np.arange(n) - np.repeat(np.cumsum(per_article) - per_article, per_article)
    best = order[rank < top]
    ends = np.concatenate(([0], np.cumsum(np.minimum(per_article, top))))
    names = pa.array(terms, pa.string()).take(pa.array(groups[best] % (len(terms) + 1)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([names, pa.array(score[best])], ["term", "score"]))
