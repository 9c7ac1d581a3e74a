"""Likely departments for articles that no taxonomy keyword classifies.

Naive Bayes over lemmas, learnt from the classified articles: an article goes to the
department whose articles make its words likeliest. A fifth of the examples is first kept out of
learning, to measure how often a guess is right when it is ahead of the next best one by
so much; that is the confidence. The final model learns from all examples.

Scores are sums of decimals, so they depend neither on the order of rows nor on the run.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.operators.joins import bounded_broadcast
from newsprism.sources.shared import materialized

SMOOTHING = 0.1
HELD_OUT = 5
"""One in so many examples measures the confidence, chosen by content so that copies stay together."""
BROADCAST_LEMMAS = 200_000
"""Lemmas have a weight for each department, so fewer of them fit in a broadcast than in a dictionary."""

_SCORE = "decimal(28,9)"


def suggest_departments(articles: DataFrame) -> DataFrame:
    """(_id, department, confidence) for each row of `articles` (_id, lemmas, departments) without departments.

    An article with several departments is an example of each. Without any example there are no
    rows. Articles without a lemma that examples have get the most frequent department.
    """
    rows = materialized(articles.withColumn("lemmas", F.coalesce("lemmas", F.array().cast("array<string>"))))
    examples, others = rows.where(F.size("departments") > 0), rows.where(F.size("departments") == 0)
    held_out = F.pmod(F.xxhash64("lemmas"), F.lit(HELD_OUT)) == 0
    trial = _guesses(examples.where(held_out), examples.where(~held_out))
    rates = trial.groupBy("lead").agg(
        ((F.count_if(F.array_contains("departments", F.col("department"))) + 1) / (F.count("*") + 2)).alias("confidence")
    )
    return (
        _guesses(others, examples)
        .join(F.broadcast(rates), "lead", "left")  # at most one row for each doubling of the lead
        .select("_id", "department", F.coalesce("confidence", F.lit(0.5)).alias("confidence"))
    )


def _guesses(articles: DataFrame, examples: DataFrame) -> DataFrame:
    """`articles` with their likeliest department and its lead over the next one, in doublings; empty without examples."""
    # one row for each department of the taxonomy
    known = (
        examples.select(F.explode(F.array_distinct("departments")).alias("department"), F.size("lemmas").alias("n"))
        .groupBy("department").agg(F.count("*").alias("articles"), F.sum("n").alias("lemmas")).orderBy("department").collect()
    )
    if not known:
        return articles.select("_id", "departments", F.lit(None).cast("string").alias("department"), F.lit(0).alias("lead")).limit(0)
    words = examples.select("departments", F.explode("lemmas").alias("lemma"))
    counts = materialized(words.groupBy("lemma").agg(*[
        F.count_if(F.array_contains("departments", r.department)).alias(f"n{i}") for i, r in enumerate(known)
    ]))
    n_lemmas = counts.count()

    def weight(i: int) -> Column:
        return (F.log(F.col(f"n{i}") + SMOOTHING) - log(known[i].lemmas + SMOOTHING * max(n_lemmas, 1))).cast("decimal(18,9)")

    weights = counts.select("lemma", *[weight(i).alias(f"w{i}") for i in range(len(known))])
    found = (
        articles.select("_id", F.explode("lemmas").alias("lemma"))
        .join(bounded_broadcast(weights, BROADCAST_LEMMAS), "lemma")
        .groupBy("_id")
        .agg(*[F.sum(f"w{i}").cast(_SCORE).alias(f"s{i}") for i in range(len(known))])
    )
    scores = [
        F.struct(
            (F.coalesce(f"s{i}", F.lit(0).cast(_SCORE)) + F.lit(log(r.articles)).cast("decimal(18,9)")).alias("score"),
            F.lit(-i).alias("place"),
            F.lit(r.department).alias("department"),
        )
        for i, r in enumerate(known)
    ]
    ranked = articles.join(found, "_id", "left").select("_id", "departments", F.sort_array(F.array(*scores), asc=False).alias("ranked"))
    best, second = F.get("ranked", F.lit(0)), F.get("ranked", F.lit(1))
    ahead = F.coalesce((best["score"] - second["score"]).cast("double"), F.lit(0.0))
    return ranked.select("_id", "departments", best["department"].alias("department"), F.floor(F.log2(1 + ahead)).cast("int").alias("lead"))
