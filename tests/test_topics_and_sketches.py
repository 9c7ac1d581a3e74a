from __future__ import annotations

import random
from collections import Counter, defaultdict

from newsprism.jobs import load_articles, load_enrichment
from newsprism.plans.sketches import add_articles, distinct_lemmas
from newsprism.sources.resources import Resources


def test_sketches_added_in_runs_equal_exact_counts(spark, data_root, scratch):
    data = str(data_root / "odd")
    articles, resources = load_articles(spark, data), Resources.load(spark, data)
    root = f"{scratch}/sketches"
    assert distinct_lemmas(spark, root).count() == 0
    n = [add_articles(articles.where("_id < '8'"), resources, root), add_articles(articles, resources, root), add_articles(articles, resources, root)]
    assert n[0] > 0 and n[1] > 0 and n[2] == 0
    got = {(r.level, r.news_site, r.week): (r.n_articles, r.est_distinct_lemmas) for r in distinct_lemmas(spark, root).collect()}
    e = load_enrichment(spark, data)
    lemmas = defaultdict(set)
    for r in e.lemmas.select("_id", "lemma").distinct().collect():
        lemmas[r._id].add(r.lemma)
    counts, exact = Counter(), defaultdict(set)
    for r in e.eligible.selectExpr("_id", "news_site", "cast(date_trunc('week', crawl_time) as date) week").collect():
        for key in (("site_week", r.news_site, r.week), ("site", r.news_site, None), ("week", None, r.week), ("total", None, None)):
            counts[key] += 1
            exact[key] |= lemmas[r._id]
    assert {k: v[0] for k, v in got.items()} == counts
    assert all(abs(got[k][1] - len(exact[k])) <= 0.05 * len(exact[k]) for k in counts)
