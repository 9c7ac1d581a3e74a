from __future__ import annotations

import datetime as dt
import os

from builders import article, articles_df
from newsprism.schema import LOG_SCHEMA
from newsprism.sources.store import Store, current_view, read_log
from newsprism.streaming import enrich_stream as stream

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def log_row(_id, batch_id, minutes, **fields):
    row = {f.name: None for f in LOG_SCHEMA.fields}
    row.update(_id=_id, batch_id=batch_id, written_at=T0 + dt.timedelta(minutes=minutes), **fields)
    return tuple(row[f.name] for f in LOG_SCHEMA.fields)


def test_view_takes_latest_supplied_value_per_field(spark):
    log = spark.createDataFrame(
        [
            log_row("a", 1, 0, title="x", intro="y"),
            log_row("a", 2, 5, title="z"),
            log_row("a", 2, 5, title="z"),
            log_row("b", 3, 1, departments=[]),
            log_row("b", 1, 9, departments=["Sport"], title="late"),
        ],
        LOG_SCHEMA,
    )
    view = {r._id: r for r in current_view(log).collect()}
    assert (view["a"].title, view["a"].intro) == ("z", "y")
    assert view["a"].last_written_at == (T0 + dt.timedelta(minutes=5)).replace(tzinfo=None)
    assert view["b"].departments == ["Sport"] and view["b"].title == "late"


def test_missing_store_reads_as_empty(spark, scratch):
    assert read_log(spark, os.path.join(scratch, "nothing-here")).count() == 0
    assert Store(spark, os.path.join(scratch, "no-store")).ids().count() == 0


def test_append_is_idempotent_per_tag_and_compaction_keeps_the_view(spark, scratch):
    store = Store(spark, scratch)
    base = spark.createDataFrame([log_row("a", 1, 0, title="x", intro="y"), log_row("b", 1, 0, title="b1")], LOG_SCHEMA)
    store.import_log(base)
    upd = spark.createDataFrame([("a", "z", None)], "_id string, title string, intro string")
    store.append(upd, tag="job-e0")
    store.append(upd, tag="job-e0")
    assert len(store.batches()) == 2
    before = sorted(tuple(r) for r in store.view().drop("last_written_at").collect())
    version = store.compact()
    assert store.compact() == version
    after = sorted(tuple(r) for r in store.view().drop("last_written_at").collect())
    assert before == after
    a = store.view().where("_id = 'a'").collect()[0]
    assert (a.title, a.intro) == ("z", "y")
    store.append(spark.createDataFrame([("b", "b2")], "_id string, title string"))
    assert store.view().where("_id = 'b'").collect()[0].title == "b2"


def test_uncommitted_batch_is_invisible_and_replaced(spark, scratch):
    store = Store(spark, scratch)
    partial = os.path.join(scratch, "log", f"batch-{1:020d}")
    spark.createDataFrame([log_row("ghost", 1, 0, title="half")], LOG_SCHEMA).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert store.ids().count() == 0
    bid, _ = store.append(spark.createDataFrame([("a", "t")], "_id string, title string"))
    assert bid == 1
    assert [r._id for r in store.ids().collect()] == ["a"]


def _write_articles(spark, rows, folder):
    articles_df(spark, rows).write.mode("overwrite").parquet(folder)


def _resources_dir(spark, folder):
    res_tables = {
        "lexicon_lines": spark.createDataFrame([(1, "gut|ADJX\t0.5")], "line_no bigint, line string"),
        "taxonomy_json": spark.createDataFrame([("t", '{"Sport": ["Sport"]}')], "source string, body string"),
        "stop_words": spark.createDataFrame([("und",)], "word string"),
        "lemma_forms": spark.createDataFrame([("Spiele", "Spiel")], "form string, lemma string"),
        "gazetteer": spark.createDataFrame([("Anna", "PER")], "phrase string, label string"),
    }
    for name, df in res_tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# Invented articles: two eligible ones and a short one.
ROWS = [
    article("a1", "Anna spielt gut Sport und Spiele."),
    article("a2", "Noch ein Text, lang genug zum Lesen."),
    article("s1", "zu kurz"),
]


def test_batches_that_come_after_a_snapshot_are_read_whatever_their_number(spark, scratch):
    store = Store(spark, scratch)
    rows = spark.createDataFrame([("a", "x")], "_id string, title string")
    store.append(rows)
    other = Store(spark, scratch)
    claimed = store.claim_batch_id()
    assert claimed != other.claim_batch_id()
    store.compact()
    # a writer that claimed its id before the snapshot commits only now
    late = spark.createDataFrame([log_row("late", claimed, 0, title="l")], LOG_SCHEMA)
    late.write.parquet(f"{scratch}/log/batch-{claimed:020d}")
    store.import_log(spark.createDataFrame([log_row("imported", 1, 0, title="i")], LOG_SCHEMA))
    assert {r._id for r in store.ids().collect()} == {"a", "late", "imported"}
    store.compact()
    assert {r._id for r in store.ids().collect()} == {"a", "late", "imported"}


def test_an_append_is_later_than_writes_from_a_clock_ahead(spark, scratch):
    store = Store(spark, scratch)
    ahead = dt.datetime(2199, 1, 1, tzinfo=dt.timezone.utc)
    store.append(spark.createDataFrame([("a", "old")], "_id string, title string"), written_at=ahead)
    store.append(spark.createDataFrame([("a", "new")], "_id string, title string"))
    assert [r.title for r in store.view().collect()] == ["new"]


def test_a_new_checkpoint_on_a_used_store_writes_what_is_new(spark, scratch):
    src, res = os.path.join(scratch, "articles.parquet"), _resources_dir(spark, os.path.join(scratch, "res"))
    root = os.path.join(scratch, "store")
    articles_df(spark, ROWS[:1]).write.parquet(src)
    stream.stream_enrich(spark, src, root, res, os.path.join(scratch, "first"))
    articles_df(spark, ROWS[1:]).write.mode("append").parquet(src)
    rows = stream.stream_enrich(spark, src, root, res, os.path.join(scratch, "second"))
    assert sorted(r._id for r in rows.collect()) == ["a1", "a2"]


def test_a_stream_reads_a_table_that_is_a_single_file(spark, scratch):
    folder = os.path.join(scratch, "folder")
    articles_df(spark, ROWS).coalesce(1).write.parquet(folder)
    (name,) = (n for n in os.listdir(folder) if n.startswith("part-"))
    args = dict(table_root=os.path.join(scratch, "days"), checkpoint=os.path.join(scratch, "c"))
    got = stream.stream_site_daily_counts(spark, os.path.join(folder, name), **args)
    assert sum(r.n_rows for r in got.collect()) == len(ROWS)
