"""Jobs without a SQL statement, checked against exact or batch computations."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from builders import article, articles_df

from newsprism import jobs
from newsprism.plans import reports as rp
from newsprism.plans.enrich import Enrichment
from newsprism.sources.resources import Resources
from newsprism.sources.store import read_log, processed_ids
from newsprism.streaming import enrich_stream as stream


def test_distinct_lemma_estimates_within_five_percent(spark, data_root):
    d = str(data_root / "sf0.01")
    e = jobs.load_enrichment(spark, d)
    est = {r.news_site: (r.n_articles, r.est_distinct_lemmas) for r in rp.approx_distinct_lemmas_by_site(e).collect()}
    exact = defaultdict(set)
    sites = {r._id: r.news_site for r in e.eligible.select("_id", "news_site").collect()}
    for r in e.lemmas.collect():
        exact[sites[r._id]].add(r.lemma)
    articles = Counter(sites.values())
    assert set(est) == set(exact)
    for site, lemmas in exact.items():
        n, got = est[site]
        assert n == articles[site]
        assert abs(got - len(lemmas)) <= 0.05 * len(lemmas)


def test_read_time_quantiles_within_one_percent_rank(spark, data_root):
    d = str(data_root / "sf0.01")
    e = jobs.load_enrichment(spark, d)
    got = {r.news_site: r for r in rp.approx_read_time_quantiles(e).collect()}
    times = defaultdict(list)
    for r in rp._features(e).collect():
        times[r.news_site].append(r.read_time)
    for site, values in times.items():
        values.sort()
        n = len(values)
        row = got[site]
        assert row.n_articles == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


# Invented articles arriving in two files; "late" carries an old crawl time.
ROWS_1 = [
    article("a", "Sport ist gut und gesund.", keywords=["Sport"], news_site="s1"),
    article("b", "zu kurz", news_site="s1"),
]
ROWS_2 = [
    article("c", "Noch mehr Sport im Text.", keywords=None, news_site="s2"),
    article("late", "Ein alter Text kommt spät.", keywords=["Geld"], news_site="s1",
            crawl_time=ROWS_1[0]["crawl_time"].replace(month=1)),
]


def _resources_dir(spark, folder):
    tables = {
        "lexicon_lines": spark.createDataFrame([(1, "gut|ADJX\t0.5")], "line_no bigint, line string"),
        "taxonomy_json": spark.createDataFrame([("t", '{"Sport": ["Sport", "sport"], "Wirtschaft": ["Geld"]}')], "source string, body string"),
        "stop_words": spark.createDataFrame([("und",)], "word string"),
        "lemma_forms": spark.createDataFrame([("Texte", "Text")], "form string, lemma string"),
        "gazetteer": spark.createDataFrame([("Sport", "MISC")], "phrase string, label string"),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stream_counts_survive_a_restart_and_match_batch(spark, scratch):
    src = os.path.join(scratch, "incoming")
    res = _resources_dir(spark, os.path.join(scratch, "res"))
    articles_df(spark, ROWS_1).write.parquet(os.path.join(src, "part1"))
    dep_args = dict(table_root=os.path.join(scratch, "deps"), checkpoint=os.path.join(scratch, "ck-deps"))
    day_args = dict(table_root=os.path.join(scratch, "days"), checkpoint=os.path.join(scratch, "ck-days"))
    stream.stream_department_counts(spark, src + "/*", res, **dep_args)
    stream.stream_site_daily_counts(spark, src + "/*", **day_args)
    articles_df(spark, ROWS_2).write.parquet(os.path.join(src, "part2"))
    deps = {r.department: r.n_articles for r in stream.stream_department_counts(spark, src + "/*", res, **dep_args).collect()}
    days = {(r.news_site, r.day): (r.n_rows, r.n_eligible) for r in stream.stream_site_daily_counts(spark, src + "/*", **day_args).collect()}
    again = {r.department: r.n_articles for r in stream.stream_department_counts(spark, src + "/*", res, **dep_args).collect()}
    assert again == deps

    allrows = articles_df(spark, ROWS_1 + ROWS_2)
    e = Enrichment(allrows, Resources.load(spark, res))
    batch = Counter(d for r in e.departments.collect() for d in r.departments)
    assert deps == dict(batch)
    expected = Counter()
    eligible = Counter()
    for r in ROWS_1 + ROWS_2:
        key = (r["news_site"], r["crawl_time"].date())
        expected[key] += 1
        eligible[key] += int(r["text"] is not None and len(r["text"]) > 15)
    assert days == {k: (expected[k], eligible[k]) for k in expected}
