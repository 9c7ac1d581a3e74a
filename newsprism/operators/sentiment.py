"""Lexicon sentiment and reading time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale of the sentiment score: 0 (negative) to SCALE (positive), SCALE / 2 neutral.
SENTIMENT_SCALE = 5.0
# Reading time per token, in seconds.
SECONDS_PER_TOKEN = 0.5
SUM_TYPE = T.DecimalType(38, 6)


def weighted_lemmas(lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lemma rows with the lexicon weight of their exact form (null when unknown)."""
    return lemmas.join(lexicon, lemmas["lemma"] == lexicon["term"], "left").drop("term")


def sentiment_score(s: Column) -> Column:
    """5 / (1 + e^-s): the logistic form saturates at 0 and 5 instead of overflowing."""
    return F.lit(SENTIMENT_SCALE) / (F.lit(1.0) + F.exp(-s.cast("double")))


def sentiment_sum(articles: DataFrame, lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Exact decimal sum of lexicon weights over each article's lemmas: (_id, sentiment_sum)."""
    sums = weighted_lemmas(lemmas, lexicon).groupBy("_id").agg(F.sum("weight").alias("s"))
    return articles.select("_id").join(sums, "_id", "left").select(
        "_id", F.coalesce(F.col("s"), F.lit(0)).cast(SUM_TYPE).alias("sentiment_sum")
    )


def token_counts(tokens: DataFrame) -> DataFrame:
    """Tokens per article: (_id, n_tokens)."""
    return tokens.groupBy("_id").agg(F.count(F.lit(1)).alias("n_tokens"))


def read_time(n_tokens: Column) -> Column:
    return (F.coalesce(n_tokens, F.lit(0)) * F.lit(SECONDS_PER_TOKEN)).cast("double")
