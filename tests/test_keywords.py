"""Keyword scores against a direct, row-by-row evaluation of the definition."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from builders import article, articles_df, make_resources

from newsprism.operators.keywords import _all_caps, _unique
from newsprism.plans.enrich import Enrichment

# Invented texts with repeats, capitals, all-caps words, one-word sentences and stop words.
TEXTS = {
    "a": "Der Zug fährt. Der Zug hält in Bonn. ZUG und BAHN, Bahn und Zug! Bonn bleibt. Zug.",
    "b": "Klima Klima Klima. Die Politik streitet über Klima und Geld. Geld regiert. GELD.",
    "c": "Ein einziger langer Satz ohne Ende aber mit Wörtern Wörtern und Wörtern",
    "d": "Alpha beta. Beta gamma. Gamma alpha. Delta? Epsilon alpha beta gamma.",
}
STOP = ["der", "die", "und", "in", "ein", "mit", "über", "aber", "ohne"]


def brute_force(lemma_rows):
    """lemma_rows: list of (sent_id, pos, lemma) of one article -> [(term, score)] best first."""
    by_sent = defaultdict(list)
    for s, p, lem in sorted(lemma_rows):
        by_sent[s].append((p, lem))
    occ = defaultdict(list)
    for s, items in by_sent.items():
        for i, (p, lem) in enumerate(items):
            left = items[i - 1][1].lower() if i > 0 else None
            right = items[i + 1][1].lower() if i + 1 < len(items) else None
            occ[lem.lower()].append((s, p, lem, left, right))
    tfs = {t: len(o) for t, o in occ.items()}
    mean = statistics.fmean(tfs.values())
    sd = statistics.pstdev(tfs.values())
    max_tf = max(tfs.values())
    n_sent = len(by_sent)
    out = []
    for t, o in occ.items():
        tf = len(o)
        caps = sum(1 for _, _, lem, _, _ in o if sum(ch.isalpha() for ch in lem) >= 2 and all(ch.isupper() for ch in lem if ch.isalpha()))
        capd = sum(1 for _, p, lem, _, _ in o if p > 0 and lem[0].isupper())
        casing = max(caps, capd) / (1 + math.log(tf))
        sents = sorted({s for s, *_ in o})
        position = math.log(math.log(3 + statistics.median(sents)))
        frequency = tf / (mean + sd)
        lefts = [l for *_, l, _ in o if l is not None]
        rights = [r for *_, r in o if r is not None]
        dl = len(set(lefts)) / len(lefts) if lefts else 0.0
        dr = len(set(rights)) / len(rights) if rights else 0.0
        rel = 1 + (dl + dr) * tf / max_tf
        spread = len(sents) / n_sent
        s = rel * position / (casing + frequency / rel + spread / rel)
        out.append((t, s / (tf * (1 + s))))
    return sorted(out, key=lambda x: (round(x[1], 9), x[0]))[:5]


def test_keywords_match_direct_evaluation(spark):
    res = make_resources(spark, stop_words=STOP, lemmas=[("fährt", "fahren"), ("Wörtern", "Wort")])
    arts = articles_df(spark, [article(k, v) for k, v in TEXTS.items()])
    e = Enrichment(arts, res)
    lemmas = defaultdict(list)
    for r in e.lemmas.collect():
        lemmas[r._id].append((r.sent_id, r.pos, r.lemma))
    got = defaultdict(list)
    for r in e.keywords.orderBy("_id", "rank").collect():
        got[r._id].append((r.term, r.score))
    assert set(got) == set(TEXTS)
    for _id, rows in lemmas.items():
        expected = brute_force(rows)
        assert [t for t, _ in got[_id]] == [t for t, _ in expected], _id
        for (_, a), (_, b) in zip(got[_id], expected):
            assert math.isclose(a, b, rel_tol=1e-9)
    assert all(len(v) <= 5 for v in got.values())
    from newsprism.operators import keywords as kw

    by_rows = sorted(tuple(r) for r in kw.extract_keywords(kw.occurrences_from_rows(e.lemmas)).collect())
    assert by_rows == sorted(tuple(r) for r in e.keywords.collect())


def test_article_without_lemmas_has_no_keywords(spark):
    res = make_resources(spark, stop_words=["und"])
    e = Enrichment(articles_df(spark, [article("x", "und und und 123 456 !!")]), res)
    assert e.keywords.count() == 0
    assert e.enriched.collect()[0].keywords_extracted == []


@pytest.mark.parametrize("values", [[], [0], [7, 0, 7, 3, 0, 2**40]])
def test_different_values_in_order(values):
    assert _unique(np.array(values, np.int64)).tolist() == sorted(set(values))


@pytest.mark.parametrize("lemma,expected", [("", False), ("A", False), ("EU", True), ("Eu", False), ("E\u0301U", True), ("E\u0345U", True), ("ǅU", False), ("EUª", False)])
def test_all_caps(lemma, expected):
    """Marks are no letters; title case and letters without case are not upper case."""
    assert _all_caps(lemma) == expected
