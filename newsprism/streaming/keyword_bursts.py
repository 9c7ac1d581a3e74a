"""Keywords that rise within hours, noticed while crawled articles stream in.

Windows last six hours, from midnight UTC. A keyword bursts in a window if at least
two of its articles have it, and more than in the four windows before together.

Under `<table_root>/<query id>` each micro-batch writes one folder, named by its epoch, of

    open      the state: articles of the newest window so far and the four before
    alerts    bursts of the newest window, found from that state alone
    on_time   articles that arrived while their window was open
    late      articles whose window had closed, so no alert took account of them

A replayed micro-batch starts from the state before it and overwrites its own folders, so
it counts nothing twice. The final result takes late articles into account, however old. An
article crawled far in the future closes all windows before it: alerts then stop until its
time comes, while the final result stays right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism.operators import text as tx
from newsprism.plans.enrich import Enrichment
from newsprism.sources.resources import Resources
from newsprism.streaming.enrich_stream import _finish, _start, read_article_stream

WINDOW_HOURS = 6
EARLIER_WINDOWS = 4
MIN_ARTICLES = 2

_MICROS = WINDOW_HOURS * 3600 * 1_000_000
_ARTICLES = "_id string, window_start timestamp, terms array<string>"


def window_start(ts: str) -> Column:
    """Start of the window holding a timestamp, in any session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS)) * F.lit(_MICROS))


def article_terms(articles: DataFrame, resources: Resources) -> DataFrame:
    """(_id, window_start, terms) of eligible articles with a crawl time and a keyword, each _id once."""
    timed = tx.eligible(articles).where("crawl_time is not null")
    found = Enrichment(timed, resources)
    if found.in_rows:
        rows = found.rows("_id", "crawl_time", "keywords_extracted").where(F.size("keywords_extracted") > 0)
    else:
        once = timed.select("_id", "crawl_time", "text").dropDuplicates(["_id"])
        rows = once.select("_id", "crawl_time").join(Enrichment(once, resources).keyword_arrays, "_id")
    return rows.select("_id", window_start("crawl_time").alias("window_start"), F.array_distinct("keywords_extracted").alias("terms"))


def keyword_bursts(terms: DataFrame) -> DataFrame:
    """(window_start, term, n_articles, n_before) of all bursts, from rows as `article_terms` gives them.

    An _id that arrived more than once counts in its earliest window.
    """
    once = terms.groupBy("_id").agg(F.min(F.struct("window_start", "terms")).alias("a"))
    counts = (
        once.select("a.window_start", F.explode("a.terms").alias("term"))
        .groupBy("window_start", "term")
        .agg(F.count("*").alias("n_articles"))
    )
    # a term has one row a window here, however many articles have it
    before = Window.partitionBy("term").orderBy(F.unix_micros("window_start")).rangeBetween(-EARLIER_WINDOWS * _MICROS, -1)
    return counts.withColumn("n_before", F.coalesce(F.sum("n_articles").over(before), F.lit(0))).where(
        (F.col("n_articles") >= MIN_ARTICLES) & (F.col("n_articles") > F.col("n_before"))
    ).select("window_start", "term", "n_articles", "n_before")


def _still_open(newest: Column) -> Column:
    return F.unix_micros("window_start") >= F.unix_micros(newest) - F.lit(EARLIER_WINDOWS * _MICROS)


def stream_keyword_bursts(
    spark: SparkSession,
    articles_dir: str,
    resources_dir: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in what has arrived, and return all bursts so far, late articles included.

    Run again with the same checkpoint, it resumes after the last committed micro-batch.
    """
    resources = Resources.load(spark, resources_dir)

    def folder(query_id: str, table: str, epoch: int) -> str:
        return f"{table_root}/{query_id}/{table}/epoch-{epoch:020d}"

    def write_batch(batch: DataFrame, query_id: str, epoch: int) -> None:
        def stored(table: str, rows: DataFrame) -> DataFrame:
            rows.write.mode("overwrite").parquet(folder(query_id, table, epoch))
            return spark.read.schema(rows.schema).parquet(folder(query_id, table, epoch))

        arrived = article_terms(batch, resources)
        state = (
            spark.read.schema(_ARTICLES).parquet(folder(query_id, "open", epoch - 1))
            if epoch
            else spark.createDataFrame([], _ARTICLES)
        )
        newest = F.lit(state.agg(F.max("window_start")).first()[0]).cast("timestamp")
        in_time = F.coalesce(_still_open(newest), F.lit(True))
        stored("late", arrived.where(~in_time))
        known = state.unionByName(stored("on_time", arrived.where(in_time)))
        newest = F.lit(known.agg(F.max("window_start")).first()[0]).cast("timestamp")
        now_open = stored("open", known.where(_still_open(newest)).dropDuplicates(["_id"]))
        stored("alerts", keyword_bursts(now_open).where(F.col("window_start") == newest))

    stream = read_article_stream(spark, articles_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query_id = _finish(_start(writer, write_batch))
    tables = [f"{table_root}/{query_id}/{table}/epoch-*" for table in ("on_time", "late")]
    return keyword_bursts(spark.read.schema(_ARTICLES).parquet(*tables))
