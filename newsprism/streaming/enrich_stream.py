"""Structured Streaming entry points.

Crawled articles arrive as files; the stream reads them with the declared raw
schema. Enrichment needs per-article ranking windows, which Spark rejects on
streaming plans, so each micro-batch is enriched as a static DataFrame inside
`foreachBatch`. Delivery is at least once: a micro-batch replayed after a
failure carries the same query id and epoch, and the store append is tagged with
both, so the replay is recognised and writes nothing twice. A new checkpoint location is a new
query with an id of its own. Progress survives a stop in the checkpoint location.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newsprism.functions.text import is_eligible
from newsprism.operators import text as tx
from newsprism.plans.enrich import Enrichment
from newsprism.plans.reports import utc_day
from newsprism.schema import DERIVED_FIELDS, ENRICHED_COLUMNS, RAW_FIELDS, RAW_SCHEMA
from newsprism.sources.resources import Resources
from newsprism.sources.store import Files, Store


def read_article_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of crawled articles from `path`: a folder of Parquet files, or a single file.

    The schema is declared, as a streaming source requires; `max_files_per_trigger`
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if Files(spark).is_file(path):
        # a stream watches folders, so it watches this file's folder for its name
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def _start(writer: DataStreamWriter, write_batch: Callable[[DataFrame, str, int], None]) -> StreamingQuery:
    """Start a query whose batches get (rows, query id, epoch); the id stays with the checkpoint."""
    query_id: Future[str] = Future()
    query = writer.foreachBatch(lambda batch, epoch: write_batch(batch, query_id.result(), epoch)).start()
    query_id.set_result(query.id.replace("-", ""))
    return query


def _finish(query: StreamingQuery) -> str:
    """Let a query that stops by itself end; its id."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query.id.replace("-", "")


def start_enrichment(
    spark: SparkSession,
    articles_dir: str,
    store_root: str,
    resources_dir: str,
    checkpoint: str,
    stream_name: str = "enrich",
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start enriching new articles as they arrive, skipping ids already in the store.

    Each micro-batch: eligible rows whose _id the store lacks are enriched and
    appended as one batch tagged `<stream_name>-<query id>-e<epoch>`. The query runs
    until it is stopped; with `available_now` it ends with what has arrived.
    """
    resources = Resources.load(spark, resources_dir)
    store = Store(spark, store_root)

    def write_batch(batch: DataFrame, query_id: str, epoch: int) -> None:
        tag = f"{stream_name}-{query_id}-e{epoch}"
        if store.batch_for_tag(tag) is not None:
            return
        fresh = tx.eligible(batch).join(store.ids(), "_id", "left_anti")
        if not fresh.select("_id").isEmpty():
            store.append(Enrichment(fresh, resources).enriched, tag=tag)

    writer = read_article_stream(spark, articles_dir, max_files_per_trigger).writeStream
    writer = writer.option("checkpointLocation", checkpoint)
    return _start(writer.trigger(availableNow=True) if available_now else writer, write_batch)


def stream_enrich(
    spark: SparkSession,
    articles_dir: str,
    store_root: str,
    resources_dir: str,
    checkpoint: str,
    stream_name: str = "enrich",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Enrich what has arrived, and return every row this stream has written to the store.

    Run again with the same checkpoint, it resumes after the last committed micro-batch.
    """
    args = (spark, articles_dir, store_root, resources_dir, checkpoint, stream_name, max_files_per_trigger)
    _finish(start_enrichment(*args, available_now=True))
    return stream_rows(Store(spark, store_root), stream_name)


def stream_rows(store: Store, stream_name: str) -> DataFrame:
    """Rows a named stream has written, one per _id."""
    paths = [p for _, t, p in store.batches() if t and t.startswith(f"{stream_name}-")]
    if not paths:
        return store.spark.createDataFrame([], _enriched_schema(store.spark))
    return store.batch_rows(paths, ENRICHED_COLUMNS)


def _enriched_schema(spark: SparkSession) -> T.StructType:
    types = dict(RAW_FIELDS) | dict(DERIVED_FIELDS)
    return T.StructType([T.StructField(c, types[c], True) for c in ENRICHED_COLUMNS])


def stream_department_counts(
    spark: SparkSession,
    articles_dir: str,
    resources_dir: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-department article counts over a stream of crawled articles.

    Each micro-batch classifies its eligible articles and writes (_id, department)
    rows to a folder named by its epoch (overwritten on replay). The counts are a
    grouped aggregation over that table with each _id counted once, so a replay
    or a restart can neither lose nor double-count an article.
    """
    resources = Resources.load(spark, resources_dir)

    def write_batch(batch: DataFrame, query_id: str, epoch: int) -> None:
        e = Enrichment(tx.eligible(batch), resources)
        e.departments.select("_id", F.explode("departments").alias("department")).write.mode("overwrite").parquet(
            f"{table_root}/{query_id}/epoch-{epoch:020d}"
        )

    stream = read_article_stream(spark, articles_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query_id = _finish(_start(writer, write_batch))
    assigned = spark.read.schema("_id string, department string").parquet(f"{table_root}/{query_id}/epoch-*")
    return assigned.distinct().groupBy("department").agg(F.count(F.lit(1)).alias("n_articles"))


def stream_site_daily_counts(
    spark: SparkSession,
    articles_dir: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running counts of crawled and eligible rows per (news_site, UTC crawl day).

    A stateful streaming aggregation with no watermark: a late row updates its
    own day's counts whenever it arrives. Each micro-batch's updated groups are
    written to an epoch folder; the current counts are the latest epoch's row
    per group. State and progress live in the checkpoint, so a restart resumes
    without losing or repeating rows.
    """
    stream = read_article_stream(spark, articles_dir, max_files_per_trigger)
    counts = stream.groupBy("news_site", utc_day("crawl_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.coalesce(is_eligible("text"), F.lit(False)), 1)).alias("n_eligible"),
    )

    def write_batch(batch: DataFrame, query_id: str, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite").parquet(
            f"{table_root}/{query_id}/epoch-{epoch:020d}"
        )

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query_id = _finish(_start(writer, write_batch))
    updates = spark.read.schema("news_site string, day date, n_rows bigint, n_eligible bigint, epoch bigint").parquet(
        f"{table_root}/{query_id}/epoch-*"
    )
    latest = F.struct("epoch", "n_rows", "n_eligible")
    return (
        updates.groupBy("news_site", "day")
        .agg(F.max(latest).alias("l"))
        .select("news_site", "day", F.col("l.n_rows").alias("n_rows"), F.col("l.n_eligible").alias("n_eligible"))
    )


__all__ = ["start_enrichment", "stream_enrich", "stream_department_counts", "stream_site_daily_counts", "read_article_stream"]
