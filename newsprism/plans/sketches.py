"""Distinct lemmas by site and week from stored sketches, so that no article is read twice.

Each run adds one sketch (HyperLogLog) for every site and week that its new articles
belong to. Sketches of the same words merge without counting any twice, so longer spans and
totals come from the stored ones alone.

Layout under the root: `ids/run-<name>` lists the articles that a run has counted and
`sketches/run-<name>` holds its sketches. The latter is written last, and a run counts
only once that is complete, so a run that fails is as if it had never been. One run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators import text as tx
from newsprism.plans.enrich import Enrichment
from newsprism.plans.reports import iso_week_start
from newsprism.sources.resources import Resources
from newsprism.sources.store import Files

LOG2_REGISTERS = 14
"""A sketch of 2^14 registers errs by about 0.8%, one standard deviation."""
LEVELS = {"site_week": ("news_site", "week"), "site": ("news_site",), "week": ("week",), "total": ()}


def week_sketches(articles: DataFrame, resources: Resources) -> DataFrame:
    """(news_site, week, n_articles, lemmas): eligible articles and a sketch of their lemmas; null sites and weeks are groups too."""
    e = Enrichment(articles, resources)
    rows = e.eligible.select("_id", "news_site", iso_week_start("crawl_time").alias("week")).join(
        e.lemma_features.select("_id", F.array_distinct("lemmatizer").alias("lemmas")), "_id", "left"
    )
    rows = rows.select("news_site", "week", F.posexplode_outer("lemmas").alias("i", "lemma"))
    return rows.groupBy("news_site", "week").agg(
        F.count(F.when(F.coalesce("i", F.lit(0)) == 0, 1)).alias("n_articles"),
        F.hll_sketch_agg("lemma", F.lit(LOG2_REGISTERS)).alias("lemmas"),
    )


def _runs(spark: SparkSession, root: str) -> list[str]:
    files = Files(spark)
    return [name for name in files.names(f"{root}/sketches") if files.exists(f"{root}/sketches/{name}/_SUCCESS")]


def add_articles(articles: DataFrame, resources: Resources, root: str) -> int:
    """Count the eligible articles that no earlier run has counted, and return how many there were."""
    spark = articles.sparkSession
    new = tx.eligible(articles)
    if runs := _runs(spark, root):
        new = new.join(spark.read.parquet(*[f"{root}/ids/{run}" for run in runs]), "_id", "left_anti")
    run = f"run-{uuid.uuid4().hex}"
    new.select("_id").write.parquet(f"{root}/ids/{run}")
    ids = spark.read.parquet(f"{root}/ids/{run}")
    n = ids.count()
    if n:
        week_sketches(articles.join(ids, "_id", "left_semi"), resources).write.parquet(f"{root}/sketches/{run}")
    return n


def distinct_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """(level, news_site, week, n_articles, est_distinct_lemmas) for each site and week, site, week, and in total.

    Columns by which a level does not group are null.
    """
    runs = _runs(spark, root)
    if not runs:
        return spark.createDataFrame([], "level string, news_site string, week date, n_articles long, est_distinct_lemmas long")
    stored = spark.read.parquet(*[f"{root}/sketches/{run}" for run in runs])
    merged = [F.sum("n_articles").alias("n_articles"), F.hll_union_agg("lemmas").alias("lemmas")]
    by_week = stored.groupBy("news_site", "week").agg(*merged)
    found = None
    for level, columns in LEVELS.items():
        group = by_week.groupBy(F.lit(level).alias("level"), *columns).agg(*merged)
        rows = group.select(
            "level",
            *[F.col(c) if c in columns else F.lit(None).cast(t).alias(c) for c, t in (("news_site", "string"), ("week", "date"))],
            "n_articles",
            F.coalesce(F.hll_sketch_estimate("lemmas"), F.lit(0)).alias("est_distinct_lemmas"),
        )
        found = rows if found is None else found.unionByName(rows)
    return found
