"""Changes over time against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from builders import BASE_TIME, article, articles_df, make_resources

from newsprism import jobs
from newsprism.plans.enrich import Enrichment
from newsprism.plans.history import AS_OF_FIELDS, recrawl_enrichment_changes, store_as_of, text_edits
from newsprism.plans.reports import site_keyword_novelty
from newsprism.schema import LOG_SCHEMA


def at(days: float) -> dt.datetime:
    return BASE_TIME + dt.timedelta(days=days)


def crawl(_id, text, when, url="u"):
    return article(_id, text, long_url=url, crawl_time=when)


def test_each_edit_and_each_return_gives_a_row(spark):
    one, two = "The minister praised the harbour.", "The minister blamed the harbour."
    rows = [
        crawl("d", one, at(2)), crawl("a", one, at(0)), crawl("c", two, at(1)), crawl("b", one, at(0)), crawl("e", one, at(2)),
        crawl("n", "Text without any crawl time.", None), crawl("s", "short", at(1.5)), crawl("x", two, at(0), "other"), crawl("y", two, at(0), None), crawl("z", one, at(1), None),
    ]
    edits = {(r._id, r.previous_id) for r in text_edits(articles_df(spark, rows)).collect()}
    assert edits == {("a", "n"), ("c", "b"), ("d", "c")}
    resources = make_resources(spark, ["praised|V 1.0", "blamed|V -1.0"], {"Crime": ["blamed"], "Sea": ["harbour"]}, ["The"])
    got = {r._id: r for r in recrawl_enrichment_changes(articles_df(spark, rows), resources).collect()}
    r = got["c"]
    assert r.sentiment_before > 2.5 > r.sentiment_after and r.long_url == "u"
    assert (r.keywords_added, r.keywords_removed, r.departments_added, r.departments_removed) == (["blamed"], ["praised"], ["Crime"], [])
    assert (got["d"].keywords_added, got["d"].departments_removed) == (["praised"], ["Crime"])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_edits_of_a_whole_crawl_equal_a_loop(spark, data_root, folder):
    by_url: dict[str, list] = {}
    articles = jobs.load_articles(spark, str(data_root / folder))
    for r in articles.where("long_url is not null and length(text) > 15").collect():
        by_url.setdefault(r.long_url, []).append(r)
    want = set()
    for rows in by_url.values():
        rows.sort(key=lambda r: (r.crawl_time is not None, r.crawl_time or dt.datetime.min, r._id))
        want |= {(b._id, a._id) for a, b in zip(rows, rows[1:]) if a.text != b.text}
    got = jobs.recrawl_enrichment_changes(spark, str(data_root / folder)).collect()
    assert {(r._id, r.previous_id) for r in got} == want and len(got) == len(want) > 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_the_store_at_each_crawl_equals_a_search(spark, data_root, folder):
    data = str(data_root / folder)
    crawls = jobs.load_articles(spark, data).select("_id", "long_url", "crawl_time").collect()
    writes = spark.read.parquet(f"{data}/article_writes.parquet").collect()
    url_of = {r._id: r.long_url for r in crawls}
    got = {r._id: r for r in jobs.store_as_of(spark, data).collect()}
    assert len(got) == len(crawls)
    found = 0
    for c in crawls:
        known = [
            w for w in writes
            if (w._id == c._id or c.long_url is not None and url_of.get(w._id) == c.long_url) and c.crawl_time is not None and w.written_at <= c.crawl_time
        ]
        known.sort(key=lambda w: (w.written_at, w.batch_id, w._id))
        row = got[c._id]
        assert (row.long_url, row.crawl_time, row.last_written_at) == (c.long_url, c.crawl_time, known[-1].written_at if known else None)
        for name in AS_OF_FIELDS:
            assert row[name] == next((w[name] for w in reversed(known) if w[name] is not None), None)
        found += bool(known)
    assert found > 0


def test_writes_at_the_moment_of_a_crawl_count_and_ties_go_by_batch(spark):
    crawls = [crawl("a", "t", at(0)), crawl("b", "t", at(3)), crawl("c", "t", at(-1)), crawl("n", "t", None)]
    fields = {f.name: None for f in LOG_SCHEMA}
    log = [
        fields | {"_id": "a", "batch_id": 2, "written_at": at(0), "title": "second", "entities": []},
        fields | {"_id": "b", "batch_id": 1, "written_at": at(0), "title": "first", "intro": "kept"},
        fields | {"_id": "gone", "batch_id": 9, "written_at": at(0), "title": "other article"},
    ]
    got = {r._id: r for r in store_as_of(articles_df(spark, crawls), spark.createDataFrame([tuple(r[f.name] for f in LOG_SCHEMA) for r in log], LOG_SCHEMA)).collect()}
    assert (got["a"].title, got["a"].intro, got["a"].entities) == ("second", "kept", [])
    assert (got["b"].title, got["b"].intro) == ("second", "kept")
    assert got["c"].title is got["n"].title is got["c"].last_written_at is None and len(got) == 4


def test_terms_are_new_after_four_weeks_without_them(spark):
    weeks = {"apple": [0, 1, 5, 10], "pear": [3, 7, 12]}
    rows = [article(f"{word}{week}", f"{word} {word} {word} {word}", crawl_time=at(7 * week), news_site=site) for word, use in weeks.items() for week in use for site in ("s", None)]
    rows.append(article("undated", "apple apple apple", crawl_time=None))
    got = sorted((r.news_site or "", r.term, (r.week - dt.date(2024, 2, 26)).days // 7, r.n_articles) for r in site_keyword_novelty(Enrichment(articles_df(spark, rows), make_resources(spark))).collect())
    assert got == [(s, t, w, 1) for s in ("", "s") for t, w in (("apple", 0), ("apple", 10), ("pear", 3), ("pear", 12))]


def test_pairs_of_entities_equal_a_loop(spark, data_root):
    data = str(data_root / "sf0.01")
    names: dict[str, set] = {}
    for r in jobs.extract_entities(spark, data).collect():
        names.setdefault(r._id, set()).add(r.entity)
    want = Counter()
    for r in jobs.load_articles(spark, data).where("crawl_time is not null").select("_id", "crawl_time").collect():
        day = r.crawl_time.date()
        want.update((day - dt.timedelta(days=day.weekday()), a, b) for a, b in combinations(sorted(names.get(r._id, ())), 2))
    got = {(r.week, r.entity_a, r.entity_b): r.n_articles for r in jobs.entity_cooccurrence(spark, data).collect()}
    assert got == want and len(got) > 100
