"""Text stages as Spark jobs over a corpus: sentences, tokens, normalization, stop
words and lemmas.

Each stage is a DataFrame → DataFrame function over long tables keyed by
(_id, sent_id, pos). Sentences and tokens come from `posexplode` over built-in
regex splits, so the stages are narrow: they keep the input's partitioning by
_id and never shuffle. Dictionary lookups are broadcast hash joins against
size-checked tables, which also run map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions import text as tx


def eligible(articles: DataFrame) -> DataFrame:
    """Articles whose text is not null and longer than 15 code points (untrimmed)."""
    return articles.where(tx.is_eligible("text"))


def sentences(articles: DataFrame) -> DataFrame:
    """One row per trimmed, non-empty sentence: (_id, sent_id, sentence).

    `articles` must already be restricted to eligible rows.
    """
    return articles.select(
        "_id", F.posexplode(tx.sentence_pieces(F.col("text"))).alias("sent_id", "sentence")
    )


def tokens(sentence_rows: DataFrame) -> DataFrame:
    """One row per token: (_id, sent_id, pos, token), pos counted from 0 per sentence."""
    return sentence_rows.select(
        "_id", "sent_id", F.posexplode(tx.token_array(F.col("sentence"))).alias("pos", "token")
    )


def normalized_tokens(token_rows: DataFrame) -> DataFrame:
    """Tokens reduced to letters and marks; tokens left empty are dropped."""
    return token_rows.select(
        "_id", "sent_id", "pos", tx.normalize_token(F.col("token")).alias("token")
    ).where(F.col("token") != "")


def remove_stopwords(token_rows: DataFrame, stop_keys: DataFrame) -> DataFrame:
    """Drop tokens whose lower case is a stop word (case-insensitive)."""
    return token_rows.join(
        stop_keys, F.lower(token_rows["token"]) == stop_keys["stop_key"], "left_anti"
    )


def lemmatize(token_rows: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Replace each token by its dictionary lemma; unknown forms pass through.

    `lemmas` has one row per form (see `lemma_dictionary_reduce`), so the left
    join yields exactly one row per token and order and repeats survive.
    """
    joined = token_rows.join(lemmas, token_rows["token"] == lemmas["form"], "left")
    return joined.select(
        "_id", "sent_id", "pos", F.coalesce(F.col("lemma"), F.col("token")).alias("lemma")
    )


def marked_tokens(
    token_rows: DataFrame, stop_keys: DataFrame, lemmas: DataFrame, vocab: DataFrame | None = None
) -> DataFrame:
    """Every token with its lemma, or a null lemma when normalization or the stop
    list removes it: (_id, sent_id, pos, token, lemma), plus `in_vocab` (the raw
    token is a word of some gazetteer phrase) when `vocab` is given.

    This is normalization, stop-word removal and lemmatization in one narrow pass
    that keeps every token row, so a single aggregation can count tokens and
    gather lemmas together. Both joins are left joins against tables with one row
    per key, so they never multiply rows.
    """
    norm = token_rows.select("_id", "sent_id", "pos", "token", tx.normalize_token(F.col("token")).alias("norm"))
    with_stop = norm.join(stop_keys, F.lower(norm["norm"]) == stop_keys["stop_key"], "left")
    with_lemma = with_stop.join(lemmas, with_stop["norm"] == lemmas["form"], "left")
    extra = []
    if vocab is not None:
        with_lemma = with_lemma.join(vocab, with_lemma["token"] == vocab["gword"], "left")
        extra = [F.col("gword").isNotNull().alias("in_vocab")]
    kept = (F.col("norm") != "") & F.col("stop_key").isNull()
    return with_lemma.select(
        "_id", "sent_id", "pos", "token",
        F.when(kept, F.coalesce(F.col("lemma"), F.col("norm"))).alias("lemma"),
        *extra,
    )
