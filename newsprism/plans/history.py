"""What changed over time: edited articles between crawls, and what the store knew at each crawl.

Both follow one URL through its crawls. A URL can hold a large share of all rows, so its
history is cut into days: a window orders the rows of one URL and day, and what a day
starts from comes from one row for each earlier day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.operators import text as tx
from newsprism.plans.enrich import Enrichment
from newsprism.plans.reports import utc_day
from newsprism.schema import STORE_FIELD_NAMES
from newsprism.sources.resources import Resources
from newsprism.sources.shared import materialized

AS_OF_FIELDS = [name for name in STORE_FIELD_NAMES if name != "long_url"]


def text_edits(articles: DataFrame) -> DataFrame:
    """(_id, previous_id, long_url): eligible crawls whose text differs from that of the crawl of the same URL before.

    Crawls are in the order of crawl_time, those without one first, then _id.
    """
    crawls = tx.eligible(articles).where("long_url is not null").select(
        "long_url", F.coalesce(F.datediff(utc_day("crawl_time"), F.lit("1970-01-01")), F.lit(-(1 << 31))).alias("day"),
        F.struct("crawl_time", "_id", F.sha2("text", 256).alias("digest")).alias("crawl"),
    )
    day = Window.partitionBy("long_url", "day").orderBy("crawl")
    ends = crawls.groupBy("long_url", "day").agg(F.max("crawl").alias("end"))
    ends = ends.select("long_url", "day", F.lag("end").over(Window.partitionBy("long_url").orderBy("day")).alias("day_before"))
    pairs = crawls.withColumn("before", F.lag("crawl").over(day)).join(ends, ["long_url", "day"])
    return pairs.withColumn("before", F.coalesce("before", "day_before")).where("crawl.digest != before.digest").select(
        F.col("crawl._id").alias("_id"), F.col("before._id").alias("previous_id"), "long_url"
    )


def recrawl_enrichment_changes(articles: DataFrame, resources: Resources) -> DataFrame:
    """What each edit of a text changed: sentiment before and after, and the keywords and departments that came and went.

    Only crawls next to an edit are enriched. Lists are sorted, without repeats and never null.
    """
    edits = materialized(text_edits(articles))
    ids = edits.select("_id").union(edits.select("previous_id")).distinct()
    e = Enrichment(articles.join(ids, "_id", "left_semi"), resources)
    none = F.array().cast("array<string>")
    features = materialized(
        e.scores.join(e.departments, "_id").join(e.keyword_arrays, "_id", "left").select(
            "_id", "sentiments", F.coalesce("keywords_extracted", none).alias("keywords"), "departments"
        )
    )
    after, before = (features.select(F.col("_id").alias(name), F.struct("*").alias(side)) for name, side in (("_id", "after"), ("previous_id", "before")))

    def only_in(one: str, other: str, field: str) -> Column:
        return F.array_sort(F.array_except(f"{one}.{field}", f"{other}.{field}"))

    return edits.join(after, "_id").join(before, "previous_id").select(
        "_id", "previous_id", "long_url",
        F.col("before.sentiments").alias("sentiment_before"), F.col("after.sentiments").alias("sentiment_after"),
        *[
            only_in(*sides, field).alias(f"{field}_{what}")
            for field in ("keywords", "departments")
            for what, sides in (("added", ("after", "before")), ("removed", ("before", "after")))
        ],
    )


def store_as_of(articles: DataFrame, log_rows: DataFrame) -> DataFrame:
    """For each crawl, what the store held about its article at that moment.

    An article's writes are those under the _id of any crawl of the same long_url, or of
    the crawl itself where that is null. Each field has the last value supplied at or before
    crawl_time, by written_at, batch_id and _id; null means "not supplied". A crawl without
    a time, or before the first write, has nulls.
    """
    key = F.coalesce(F.concat(F.lit("url "), F.col("long_url")), F.concat(F.lit("id "), F.col("_id")))
    crawls = articles.select("_id", "long_url", "crawl_time", key.alias("key"))
    known = [*AS_OF_FIELDS, "last_written_at"]
    writes = log_rows.drop("long_url").withColumn("last_written_at", F.col("written_at")).join(crawls.select("_id", "key"), "_id")
    # A write at the very time of a crawl comes before it.
    order = F.struct(F.col("written_at").alias("time"), F.lit(0).alias("crawl"), F.col("batch_id"), F.col("_id"))
    written = writes.select("key", order.alias("at"), *known)
    order = F.struct(F.col("crawl_time").alias("time"), F.lit(1).alias("crawl"), F.lit(0).cast("long").alias("batch_id"), F.col("_id"))
    asked = crawls.where("crawl_time is not null").select("key", order.alias("at"), "long_url")
    events = written.unionByName(asked, allowMissingColumns=True).withColumn("day", utc_day("at.time"))
    so_far = Window.partitionBy("key", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("key", "day").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(c) for c in known])
    days = days.select("key", "day", *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in known])
    states = events.select("key", "day", "at", "long_url", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in known])
    found = states.where("at.crawl = 1").join(days, ["key", "day"]).select(
        F.col("at._id").alias("_id"), "long_url", F.col("at.time").alias("crawl_time"), *[F.coalesce(c, f"{c}_before").alias(c) for c in known]
    )
    return found.unionByName(crawls.where("crawl_time is null").drop("key"), allowMissingColumns=True)
