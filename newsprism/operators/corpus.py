"""Operators over the raw crawl: eligibility split, duplicates, re-crawls, links and lag.

Groupings on long_url or news_site tolerate hot keys: counts, minima and
distinct counts pre-aggregate in every task before the shuffle, and texts are
compared through a SHA-256 digest so no article body is shuffled for a
distinctness test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.operators.components import connected_components
from newsprism.sources.shared import materialized

from newsprism.functions import text as tx

NULL_TEXT = "null_text"
TOO_SHORT = "too_short"


def quarantine(articles: DataFrame) -> DataFrame:
    """Rows that can never be enriched, with the reason: (_id, news_site, reason, n_chars)."""
    n = F.char_length("text")
    return articles.where(~tx.is_eligible("text") | F.col("text").isNull()).select(
        "_id",
        "news_site",
        F.when(F.col("text").isNull(), F.lit(NULL_TEXT)).otherwise(F.lit(TOO_SHORT)).alias("reason"),
        n.cast("int").alias("n_chars"),
    )


def distinct_inputs(articles: DataFrame) -> DataFrame:
    """One row per distinct (long_url, text, keywords); nulls group together."""
    return articles.groupBy("long_url", "text", "keywords").agg(
        F.count(F.lit(1)).alias("n_ids"), F.min("_id").alias("first_id")
    )


def duplicate_urls(articles: DataFrame) -> DataFrame:
    """long_url values held by two or more rows, with their ids and crawl span."""
    return (
        articles.where(F.col("long_url").isNotNull())
        .groupBy("long_url")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.array_sort(F.collect_list("_id")).alias("ids"),
            F.min("crawl_time").alias("first_crawl"),
            F.max("crawl_time").alias("last_crawl"),
        )
        .where(F.col("n_ids") >= 2)
    )


def edited_recrawls(articles: DataFrame) -> DataFrame:
    """URLs whose crawls carry two or more distinct texts, with the latest crawl's id."""
    rows = articles.where(F.col("long_url").isNotNull() & F.col("text").isNotNull()).select(
        "long_url", "_id", "crawl_time", F.sha2("text", 256).alias("digest")
    )
    latest_key = F.struct(F.col("crawl_time").isNotNull(), F.col("crawl_time"), F.col("_id"))
    return (
        rows.groupBy("long_url")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.countDistinct("digest").alias("n_texts"),
            F.max_by("_id", latest_key).alias("latest_id"),
        )
        .where(F.col("n_texts") >= 2)
    )


def internal_link_counts(articles: DataFrame) -> DataFrame:
    """For each row with a long_url, the number of distinct other rows linking to it.

    Linkers are counted per URL once (distinct (url, linker) pairs, pre-aggregated
    map-side), and a row's own link to its URL is subtracted, so no pairs of
    articles are ever formed.
    """
    links = articles.select("_id", F.explode(F.array_distinct("links")).alias("url")).where(F.col("url").isNotNull())
    targets = articles.where(F.col("long_url").isNotNull()).select(F.col("long_url").alias("url")).distinct()
    inbound = links.join(targets, "url", "left_semi").groupBy("url").agg(F.countDistinct("_id").alias("linkers"))
    rows = articles.where(F.col("long_url").isNotNull()).select(
        "_id",
        "long_url",
        F.coalesce(F.array_contains("links", F.col("long_url")), F.lit(False)).alias("self_link"),
    )
    return rows.join(inbound, rows["long_url"] == inbound["url"], "left").select(
        "_id",
        "long_url",
        (F.coalesce("linkers", F.lit(0)) - F.col("self_link").cast("int")).cast("bigint").alias("inbound"),
    )


def crawl_lag_by_site(articles: DataFrame) -> DataFrame:
    """Seconds from publication to crawl per site, and how many claim a future publication."""
    lag = (F.unix_micros("crawl_time") - F.unix_micros("published_time")) / F.lit(1_000_000.0)
    rows = articles.where(F.col("crawl_time").isNotNull() & F.col("published_time").isNotNull()).select(
        "news_site", lag.alias("lag")
    )
    return rows.groupBy("news_site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("n_future"),
    )


def url_clusters(articles: DataFrame) -> DataFrame:
    """Rows linked, directly or through others, by a shared long_url or short_url.

    Each URL links its rows to the smallest _id among them, so a URL held by many rows
    gives one link per row; the connected components of these links are the clusters.

    Returns (_id, cluster_id, cluster_size) for clusters of two or more ids; cluster_id
    is the smallest _id.
    """
    urls = materialized(
        articles.select("_id", F.concat(F.lit("L"), F.col("long_url")).alias("url"))
        .unionByName(articles.select("_id", F.concat(F.lit("S"), F.col("short_url")).alias("url")))
        .where(F.col("url").isNotNull())
    )
    first = urls.groupBy("url").agg(F.min("_id").alias("a"))
    links = urls.join(first, "url").select("a", F.col("_id").alias("b"))
    clusters = connected_components(links)
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "component").select(
        F.col("node").alias("_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
