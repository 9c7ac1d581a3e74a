"""Copied text traced to the site that had it first.

A passage is a sentence of at least `MIN_TOKENS` tokens, told apart by a digest, so sentences
are never shuffled. Its origin is the first article that has it. Only passages that more
than one site has can be copied, so only their origins are looked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions import text as tx
from newsprism.operators.joins import bounded_broadcast
from newsprism.operators.text import eligible
from newsprism.sources.shared import materialized

MIN_TOKENS = 10


def passages(articles: DataFrame) -> DataFrame:
    """(_id, news_site, crawl_time, passage): digests of each article's distinct passages."""
    long = F.filter(tx.sentence_pieces(F.col("text")), lambda s: tx.token_count(s) >= MIN_TOKENS)
    return articles.select("_id", "news_site", "crawl_time", F.explode(F.array_distinct(long)).alias("sentence")).select(
        "_id", "news_site", "crawl_time", F.unhex(F.md5("sentence")).alias("passage")
    )


def copied_text_origins(articles: DataFrame) -> DataFrame:
    """(_id, news_site, n_passages, n_copied, source_site) of eligible articles with a site and a crawl time.

    A passage is copied if its origin, first by crawl time and then _id, is on another
    site. `source_site` is where most copied passages come from, the smallest name on ties.
    """
    dated = eligible(articles).where("news_site is not null and crawl_time is not null")
    found = materialized(passages(dated))
    origins = (
        found.groupBy("passage")
        .agg(
            F.min(F.struct("crawl_time", "_id", "news_site")).alias("first"),
            F.min("news_site").alias("low"),
            F.max("news_site").alias("high"),
        )
        .where("low != high")
        .select("passage", F.col("first.news_site").alias("origin"))
    )
    copied = (
        found.join(bounded_broadcast(materialized(origins)), "passage")
        .where("origin != news_site")
        .groupBy("_id", "origin")
        .agg(F.count("*").alias("n"))
        .groupBy("_id")
        .agg(F.sum("n").alias("n_copied"), F.min(F.struct(-F.col("n"), "origin")).alias("most"))
        .select("_id", "n_copied", F.col("most.origin").alias("source_site"))
    )
    sizes = found.groupBy("_id").agg(F.count("*").alias("n_passages"))
    return (
        dated.select("_id", "news_site")
        .join(sizes, "_id", "left")
        .join(copied, "_id", "left")
        .select("_id", "news_site", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_passages", "n_copied")], "source_site")
    )
