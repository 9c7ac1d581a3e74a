"""Extractive summary: the up to three sentences with the most keyword hits.

Sentences are cut with the summary boundary rule (abbreviation guards, "!" never
ends a sentence), words are the sentence's whitespace runs after deleting six
punctuation marks, and a hit is a word whose lower case is one of the
article's extracted keywords. The keyword array (at most five terms) is joined
by _id, and sentences are scored and ranked inside the article's row;
`sentence_keyword_hits` and `top_sentences` give the same as one row per sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions import text as tx

# Sentences kept per summary.
SUMMARY_SENTENCES = 3


def summary_sentences(articles: DataFrame) -> DataFrame:
    """(_id, sent_id, sentence) with summary boundaries; nothing is trimmed."""
    pieces = articles.select("_id", tx.summary_pieces(F.col("text")).alias("pieces"))
    return pieces.select(
        "_id", F.posexplode(tx.drop_final_empty(F.col("pieces"))).alias("sent_id", "sentence")
    )


def summary_tokens(sentence_rows: DataFrame) -> DataFrame:
    """(_id, sent_id, word_pos, word): words after deleting , . ! ? ; and -."""
    return sentence_rows.select(
        "_id", "sent_id", F.posexplode(tx.summary_words(F.col("sentence"))).alias("word_pos", "word")
    )


def sentence_keyword_hits(sentence_rows: DataFrame, keyword_arrays: DataFrame) -> DataFrame:
    """(_id, sent_id, sentence, hits): occurrences of extracted keywords per sentence."""
    joined = sentence_rows.join(keyword_arrays, "_id", "left")
    kws = F.coalesce(F.col("keywords_extracted"), F.array().cast("array<string>"))
    return joined.select("_id", "sent_id", "sentence", _hits(F.col("sentence"), kws).alias("hits"))


def hits_in_articles(articles: DataFrame) -> DataFrame:
    """As `sentence_keyword_hits`, from articles (_id, text, keywords_extracted): no sentence is shuffled."""
    pieces = articles.select("_id", "keywords_extracted", tx.summary_pieces(F.col("text")).alias("pieces"))
    sentences = pieces.select("_id", "keywords_extracted", F.posexplode(tx.drop_final_empty(F.col("pieces"))).alias("sent_id", "sentence"))
    return sentences.select("_id", "sent_id", "sentence", _hits(F.col("sentence"), F.col("keywords_extracted")).alias("hits"))


def _hits(sentence: Column, keywords: Column) -> Column:
    return F.size(F.filter(tx.summary_words(sentence, lower=True), lambda w: F.array_contains(keywords, w))).cast("int")


def best_sentences(articles: DataFrame, top: int = SUMMARY_SENTENCES) -> DataFrame:
    """As `top_sentences`, from articles (_id, text, keywords_extracted), ranked inside each article's row."""
    best = articles.select("_id", F.posexplode(_ranked(F.col("keywords_extracted"), top)).alias("at", "s"))
    hits = (-F.col("s.order")).cast("int").alias("hits")
    return best.select("_id", (F.col("at") + 1).cast("int").alias("rank"), "s.sent_id", hits, "s.sentence")


def top_sentences(hit_rows: DataFrame, top: int = SUMMARY_SENTENCES) -> DataFrame:
    """(_id, rank, sent_id, hits, sentence): most hits first, the earlier sentence on ties."""
    best = Window.partitionBy("_id").orderBy(F.desc("hits"), "sent_id")
    return (
        hit_rows.where(F.col("hits") > 0)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("_id", F.col("rank").cast("int").alias("rank"), "sent_id", "hits", "sentence")
    )


def with_summary(articles: DataFrame) -> DataFrame:
    """Articles (text, keywords_extracted, ...) with `textsum`, "" when no sentence has a hit.

    The sentences are ranked inside the article's own row, so nothing is shuffled.
    """
    best = _ranked(F.coalesce("keywords_extracted", F.array().cast("array<string>")), SUMMARY_SENTENCES)
    return articles.withColumn("textsum", F.array_join(F.transform(best, lambda s: s["sentence"]), " "))


def _ranked(keywords: Column, top: int) -> Column:
    """An article's best sentences as (order, sent_id, sentence), order being minus the hits."""

    def scored(sentence, i):
        return F.struct((-_hits(sentence, keywords)).alias("order"), i.alias("sent_id"), sentence.alias("sentence"))

    with_hits = F.filter(F.transform(tx.summary_pieces(F.col("text")), scored), lambda s: s["order"] < 0)
    return F.slice(F.sort_array(with_hits), 1, top)


def summarize(articles: DataFrame, keyword_arrays: DataFrame) -> DataFrame:
    """(_id, textsum) for every article."""
    return with_summary(articles.select("_id", "text").join(keyword_arrays, "_id", "left")).select("_id", "textsum")
