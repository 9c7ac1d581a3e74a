"""Corpus operators against brute-force evaluations on small invented crawls."""

from __future__ import annotations

import itertools
import re

from builders import article, articles_df

from newsprism.operators import corpus
from newsprism.operators import near_duplicates as nd
from newsprism.sources.shared import materialized

ROWS = [
    article("a", "x" * 20, long_url="u1", short_url="s1", links=["u2", "u2", "u1"]),
    article("b", "x" * 20, long_url="u1", short_url="s2", links=["u3"]),
    article("c", "y" * 20, long_url="u2", short_url="s2", links=["u1", None]),
    article("d", "z" * 20, long_url="u3", short_url="s9", links=[]),
    article("e", None, long_url=None, short_url="s9", links=["u2"]),
    article("f", "w" * 20, long_url="u4", short_url=None, links=None),
    article("g", "v" * 20, long_url=None, short_url=None, links=["u4"]),
]


def brute_clusters(rows):
    parent = {r["_id"]: r["_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r1, r2 in itertools.combinations(rows, 2):
        if (r1["long_url"] and r1["long_url"] == r2["long_url"]) or (r1["short_url"] and r1["short_url"] == r2["short_url"]):
            a, b = find(r1["_id"]), find(r2["_id"])
            parent[max(a, b)] = min(a, b)
    groups = {}
    for r in rows:
        groups.setdefault(find(r["_id"]), []).append(r["_id"])
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_url_clusters_match_union_find(spark):
    got = {r._id: (r.cluster_id, r.cluster_size) for r in corpus.url_clusters(articles_df(spark, ROWS)).collect()}
    assert got == brute_clusters(ROWS)


def test_internal_link_counts(spark):
    got = {r._id: r.inbound for r in corpus.internal_link_counts(articles_df(spark, ROWS)).collect()}
    expected = {}
    for r in ROWS:
        if r["long_url"] is None:
            continue
        expected[r["_id"]] = len({o["_id"] for o in ROWS if o["_id"] != r["_id"] and r["long_url"] in (o["links"] or [])})
    assert got == expected


def test_quarantine_reasons(spark):
    rows = [article("n", None), article("e", ""), article("s", "a" * 15), article("ok", "a" * 16)]
    got = {r._id: (r.reason, r.n_chars) for r in corpus.quarantine(articles_df(spark, rows)).collect()}
    assert got == {"n": ("null_text", None), "e": ("too_short", 0), "s": ("too_short", 15)}


def test_distinct_inputs_treat_null_and_empty_keywords_apart(spark):
    rows = [
        article("a", "t" * 20, long_url=None, keywords=None),
        article("b", "t" * 20, long_url=None, keywords=None),
        article("c", "t" * 20, long_url=None, keywords=[]),
        article("d", "t" * 20, long_url=None, keywords=["k", None]),
        article("e", "t" * 20, long_url=None, keywords=["k", None]),
    ]
    got = sorted((r.keywords is None, len(r.keywords or []), r.n_ids, r.first_id) for r in corpus.distinct_inputs(articles_df(spark, rows)).collect())
    assert got == [(False, 0, 1, "c"), (False, 2, 2, "d"), (True, 0, 2, "a")]


def shingles(text):
    words = re.findall(r"[^ \t\n\x0b\f\r]+", text.lower())
    if not words:
        return set()
    if len(words) < 5:
        return {" ".join(words)}
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_match_exact_jaccard(spark):
    # Invented texts: a base, exact copies, light and heavy edits, and unrelated ones.
    base = " ".join(f"wort{i}" for i in range(60))
    texts = {
        "a": base,
        "b": base,
        "c": base,
        "d": base.replace("wort30", "anders"),
        "e": base.replace("wort10", "x").replace("wort40", "y").replace("wort50", "z"),
        "f": " ".join(f"wort{i}" for i in range(30)) + " " + " ".join(f"neu{i}" for i in range(30)),
        "g": " ".join(f"ganz{i}" for i in range(40)),
        "h": "kurz und klein",
        "i": "Kurz UND klein",
    }
    arts = articles_df(spark, [article(k, v) for k, v in texts.items()])
    got = {(r.id_a, r.id_b): r.similarity for r in nd.near_duplicate_pairs(arts).collect()}
    sets = {k: shingles(v) for k, v in texts.items()}
    for x, y in itertools.combinations(sorted(texts), 2):
        sim = len(sets[x] & sets[y]) / len(sets[x] | sets[y])
        if sim >= 0.9:
            assert (x, y) in got, (x, y, sim)
        if sim < 0.7:
            assert (x, y) not in got, (x, y, sim)
        if (x, y) in got:
            assert abs(got[(x, y)] - sim) <= 0.05


def test_near_duplicates_store_no_row_for_each_word(spark, monkeypatch):
    """Invented long texts, two of which share an id and count as one article."""
    stored = []
    monkeypatch.setattr(nd, "materialized", lambda df: stored.append(materialized(df)) or stored[-1])
    long = [" ".join(f"w{i}x{j}" for j in range(2000)) for i in range(3)]
    rows = [article("a", long[0]), article("b", long[0] + " end"), article("c", long[1]), article("c", long[2]), article("d", f"{long[1]} {long[2]}")]
    got = {(r.id_a, r.id_b): r.similarity for r in nd.near_duplicate_pairs(articles_df(spark, rows)).collect()}
    assert got == {("a", "b"): 1996 / 1997, ("c", "d"): 3992 / 3996}
    assert stored and max(df.count() for df in stored) <= len(rows)


def test_a_chain_of_150_articles_is_one_cluster(spark):
    rows = [article(f"{i:04d}", "t", long_url=f"u{i}", short_url=f"u{i + 1}") for i in range(150)]
    for r in rows[1::2]:
        r["long_url"], r["short_url"] = r["short_url"], r["long_url"]
    got = corpus.url_clusters(articles_df(spark, rows)).collect()
    assert {r._id for r in got} == {r["_id"] for r in rows}
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("0000", 150)}
