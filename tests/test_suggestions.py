"""Suggested departments against a plain loop, on made-up articles."""

from __future__ import annotations

import random
from collections import Counter
from math import log

from newsprism import jobs
from newsprism.operators.suggestions import SMOOTHING, suggest_departments

SCHEMA = "_id string, lemmas array<string>, departments array<string>"


def suggested(spark, rows: list[tuple]) -> dict[str, tuple[str, float]]:
    found = suggest_departments(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len({r._id for r in found})
    return {r._id: (r.department, r.confidence) for r in found}


def likeliest(examples: list[tuple], lemmas: list[str]) -> str:
    """Naive Bayes by loops."""
    counts: dict[str, Counter] = {}
    articles = Counter(d for _, _, departments in examples for d in departments)
    for _, words, departments in examples:
        for d in departments:
            counts.setdefault(d, Counter()).update(words)
    every = set().union(*counts.values())

    def score(d: str) -> float:
        total = counts[d].total() + SMOOTHING * len(every)
        return log(articles[d]) + sum(log((counts[d][w] + SMOOTHING) / total) for w in lemmas if w in every)

    return max(sorted(counts), key=score)


def test_guesses_equal_a_loop_and_confidence_tells_good_from_bad(spark):
    rng = random.Random(4)
    topics = {d: [f"{d}{i}" for i in range(60)] for d in ("Culture", "Money", "Sport")}
    shared = [f"word{i}" for i in range(60)]

    def text(d: str, own: int) -> list[str]:
        return rng.choices(topics[d], k=own) + rng.choices(shared, k=20)

    examples = [(f"e{i}", text(d, i % 5), [d] if i % 7 else [d, "Sport"]) for i, d in enumerate(rng.choices(list(topics), k=300))]
    asked = [(f"q{i}", text(d, own), []) for i, (d, own) in enumerate((d, own) for d in topics for own in (0, 12))]
    asked += [("none", [], []), ("null", None, []), ("new", ["unseen"], [])]
    got = suggested(spark, examples + asked)
    assert {i: d for i, (d, _) in got.items()} == {i: likeliest(examples, words or []) for i, words, _ in asked}
    assert all(0 <= c <= 1 for _, c in got.values()) and got["q1"][1] > got["none"][1]


def test_a_repeated_example_gets_its_department(spark):
    examples = [(f"e{i}", [f"w{i}-{j}" for j in range(4)], [f"D{i % 3}"]) for i in range(9)]
    got = suggested(spark, examples + [(f"q{i}", words, []) for i, (_, words, _) in enumerate(examples)])
    assert {i: d for i, (d, _) in got.items()} == {f"q{i}": f"D{i % 3}" for i in range(9)}
    assert suggested(spark, [("a", ["word"], [])]) == suggested(spark, []) == {}


def test_each_article_without_departments_gets_a_row(spark, data_root):
    data = str(data_root / "odd")
    want = {r._id for r in jobs.classify_departments(spark, data).collect() if not r.departments}
    got = jobs.suggest_departments(spark, data).collect()
    assert {r._id for r in got} == want and len(got) == len(want) > 0
