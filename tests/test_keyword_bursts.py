"""Keyword bursts of a stream against plain counting over the same articles."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from builders import article, articles_df

from newsprism import jobs
from newsprism.streaming.keyword_bursts import stream_keyword_bursts

MIDNIGHT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SIX_HOURS = dt.timedelta(hours=6)


def counted(articles: list[tuple[dt.datetime, set[str]]]) -> set[tuple]:
    """Bursts by a loop over all windows and terms."""
    n = Counter((MIDNIGHT + (when - MIDNIGHT) // SIX_HOURS * SIX_HOURS, term) for when, terms in articles for term in terms)
    before = {(w, t): sum(n[w - i * SIX_HOURS, t] for i in range(1, 5)) for w, t in list(n)}
    return {(w.replace(tzinfo=None), t, n[w, t], before[w, t]) for w, t in before if n[w, t] >= 2 and n[w, t] > before[w, t]}


def crawl(_id: str, word: str, hours: float) -> dict:
    """An invented article about one word."""
    return article(_id, f"{word} {word} {word} {word}", crawl_time=MIDNIGHT + dt.timedelta(hours=hours))


def write_resources(spark, folder: str) -> str:
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{folder}/stop_words.parquet")
    spark.createDataFrame([("x", "y")], "form string, lemma string").write.parquet(f"{folder}/lemma_forms.parquet")
    spark.createDataFrame([(1, "x|A\t0.5")], "line_no bigint, line string").write.parquet(f"{folder}/lexicon_lines.parquet")
    spark.createDataFrame([("t", "{}")], "source string, body string").write.parquet(f"{folder}/taxonomy_json.parquet")
    spark.createDataFrame([("x", "MISC")], "phrase string, label string").write.parquet(f"{folder}/gazetteer.parquet")
    return folder


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return {(w.astimezone(dt.timezone.utc).replace(tzinfo=None), *rest) for w, *rest in found}


def test_late_rows_and_restarts_count_like_one_batch(spark, scratch):
    first = [crawl("a", "harbour", 48), crawl("b", "harbour", 53.9), crawl("c", "election", 54), crawl("n", "harbour", 49) | {"crawl_time": None}]
    # late: two old articles make a burst of their own, a third one ends that of the harbour
    second = [crawl("d", "election", 59), crawl("e", "flooding", 1), crawl("f", "flooding", 2), crawl("a", "harbour", 48)]
    third = [crawl("g", "harbour", 24), crawl("h", "harbour", 47), crawl("s", "x", 48)]
    source, resources = os.path.join(scratch, "in"), write_resources(spark, os.path.join(scratch, "res"))
    args = dict(table_root=os.path.join(scratch, "tables"), checkpoint=os.path.join(scratch, "progress"))
    got, arrived = [], {}
    for i, part in enumerate([first, second, third]):
        articles_df(spark, part).coalesce(1).write.parquet(f"{source}/part{i}")
        got.append(rows(stream_keyword_bursts(spark, source + "/*", resources, **args)))
        arrived |= {r["_id"]: (r["crawl_time"], {r["text"].split()[0].lower()}) for r in part if r["crawl_time"] and len(r["text"]) > 15}
        assert got[-1] == counted(list(arrived.values()))
    assert {t for _, t, *_ in got[0]} == {"harbour"} and {t for _, t, *_ in got[2]} == {"election", "flooding"}
    tables = os.path.join(args["table_root"], os.listdir(args["table_root"])[0])
    late = spark.read.parquet(f"{tables}/late/epoch-*")
    assert {r._id for r in late.collect()} == {"e", "f", "g"}
    state = spark.read.parquet(f"{tables}/open/epoch-{2:020d}")
    assert {r._id for r in state.collect()} == {"a", "b", "c", "d", "h"}
    alerts = spark.read.parquet(f"{tables}/alerts/epoch-{1:020d}")
    assert [(r.term, r.n_articles) for r in alerts.collect()] == [("election", 2)]


def test_bursts_of_a_crawl_do_not_depend_on_the_order_of_arrival(spark, data_root, scratch):
    data = str(data_root / "odd")
    articles = jobs.load_articles(spark, data)
    times = {r._id: r.crawl_time.astimezone(dt.timezone.utc) for r in articles.where("crawl_time is not null").collect()}
    terms: dict[str, set] = {}
    for r in jobs.extract_keywords(spark, data).collect():
        terms.setdefault(r._id, set()).add(r.term)
    want = counted([(times[i], t) for i, t in terms.items() if i in times])
    for seed in (1, 2):
        parts = articles.repartition(3, (articles["_id"].substr(1, 4 + seed)))
        parts.write.parquet(f"{scratch}/{seed}/in")
        args = dict(table_root=f"{scratch}/{seed}/tables", checkpoint=f"{scratch}/{seed}/progress")
        assert rows(stream_keyword_bursts(spark, f"{scratch}/{seed}/in", data, max_files_per_trigger=seed, **args)) == want
    assert want
