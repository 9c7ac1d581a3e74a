"""The pretrained tagger and lemmatizer against plain versions, on models made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np

from newsprism.jobs import load_enrichment, pretrained_entity_tagging, pretrained_lemmatization
from newsprism.operators.lemmatizer import learned_lemmas
from newsprism.operators.tagger import best_labels, tag_entities

LABELS = ["B-LOC", "B-PER", "I-PER", "O"]
WORDS = ["Anna", "Berg", "am", "See", "geht", "Ölm", "3", "."]


def made_up_tagger(seed: int) -> dict[tuple[str, str], int]:
    pick = random.Random(seed)
    features = [f"w={w}" for w in WORDS[:5]] + [f"{k}={w}" for k in "lr" for w in ["", *WORDS[::2]]]
    features += ["s=nna", "s=erg", "s=am", "s=3", "c=A", "c=a"] + [f"p={x}" for x in ["", *LABELS]]
    return {(f, label): pick.randrange(-9, 10) for f in features for label in LABELS if pick.random() < 0.8}


def plain_score(words: list[str], labels: tuple[str, ...], model: dict) -> int:
    total = 0
    for i, (word, label) in enumerate(zip(words, labels)):
        left, right = words[i - 1] if i else "", words[i + 1] if i + 1 < len(words) else ""
        features = [f"w={word}", f"s={word[-3:]}", f"c={'A' if word[0].isupper() else 'a'}", f"l={left}", f"r={right}", f"p={labels[i - 1] if i else ''}"]
        total += sum(model.get((f, label), 0) for f in features)
    return total


def plain_mentions(words: list[str], labels: tuple[str, ...]):
    out = []
    for i, label in enumerate(labels):
        if label.startswith("I-") and i and labels[i - 1][2:] == label[2:] and labels[i - 1] != "O":
            out[-1][1] += " " + words[i]
        elif label != "O":
            out.append([i, words[i], label[2:]])
    return out


def test_mentions_equal_those_of_the_best_of_all_labellings(spark):
    pick = random.Random(5)
    for seed in range(2):
        model = made_up_tagger(seed)
        sentences = [pick.choices(WORDS, k=n) for n in (1, 1, 2, 3, 3, 4, 5, 5, 6)]
        best = [min(product(LABELS, repeat=len(s)), key=lambda x: (-plain_score(s, x, model), x[::-1])) for s in sentences]
        rows = [("a" if i % 2 else "b", i, " ".join(s)) for i, s in enumerate(sentences)] + [("c", 0, "")]
        table = [(f, label, w) for (f, label), w in model.items()]
        weights = spark.createDataFrame(table + table[:20], "feature string, label string, weight long")
        got = tag_entities(spark.createDataFrame(rows, "_id string, sent_id int, sentence string"), weights).collect()
        want = [(rows[i][0], i, *m) for i, s in enumerate(sentences) for m in plain_mentions(s, best[i])]
        assert sorted(map(tuple, got)) == sorted(want) and want


def test_a_tagger_without_weights_finds_nothing(spark):
    sentences = spark.createDataFrame([("a", 0, "Anna geht")], "_id string, sent_id int, sentence string")
    assert tag_entities(sentences, spark.createDataFrame([], "feature string, label string, weight long")).count() == 0


def test_long_and_short_sentences_are_labelled_together():
    random_ = np.random.default_rng(0)
    steps = random_.integers(-5, 6, (4, 3))
    lengths = np.array([2, 0, 3000, 1])
    scores = random_.integers(-5, 6, (lengths.sum(), 3))
    together = best_labels(scores, lengths, steps)
    at = 0
    for n in lengths:
        assert (best_labels(scores[at : at + n], np.array([n]), steps) == together[at : at + n]).all()
        at += n


def test_tagger_finds_listed_and_unlisted_names(spark, data_root):
    data = str(data_root / "sf0.01")
    found = {(r._id, r.sent_id, r.pos): (r.entity, r.label) for r in pretrained_entity_tagging(spark, data).collect()}
    listed = {(r._id, r.sent_id, r.pos): (r.entity, r.label) for r in load_enrichment(spark, data).entity_rows.collect()}
    both = sum(found.get(place) == mention for place, mention in listed.items())
    assert both > 0.5 * len(listed) and len(set(found.values()) - set(listed.values())) > 0


def plain_lemma(form: str, rows: set[tuple]) -> str:
    score = Counter({("", ""): 0})
    for ending, cut, added, weight in rows:
        if (form == ending[1:] if ending.startswith("^") else form.endswith(ending)) and form.endswith(cut):
            score[cut, added] += weight
    usable = [r for r in score if form[: len(form) - len(r[0])] + r[1]]
    cut, added = min(usable, key=lambda r: (-score[r], *r))
    return form[: len(form) - len(cut)] + added


def test_lemmas_equal_a_plain_loop_over_all_rules(spark):
    pick = random.Random(1)
    forms = ["".join(pick.choices("abeéns", k=pick.randrange(1, 8))) for _ in range(200)] + ["en", "s", "^n", "𝒳en"]
    rules = [("", ""), ("n", ""), ("en", ""), ("s", ""), ("en", "e"), ("b", "ban"), ("en", "a")]
    endings = ["", "n", "s", "en", "ben", "b", "^en", "^s", *("^" + f for f in forms[:20])]
    keys = {(e, *pick.choice(rules)) for e in endings for _ in range(4)}
    rows = [(*k, pick.randrange(-2, 3)) for k in sorted(keys)]
    model = spark.createDataFrame(rows + rows[:15], "ending string, cut string, added string, weight long")
    data = spark.createDataFrame([(f,) for f in forms + forms[:9] + [None]], "form string")
    got = {r.form: r.lemma for r in learned_lemmas(data, model).collect()}
    assert got == {f: plain_lemma(f, set(rows)) for f in forms}
    assert {r.lemma for r in learned_lemmas(data, model.limit(0)).collect()} == set(forms)


def test_model_and_dictionary_mostly_agree(spark, data_root):
    """On forms that the dictionary lists; each token keeps its place."""
    data = str(data_root / "sf0.01")
    e = load_enrichment(spark, data)
    listed = {r.form: r.lemma for r in e.resources.lemmas.collect()}
    words = {(r._id, r.sent_id, r.pos): r.token for r in e.cleaned.collect()}
    got = {(r._id, r.sent_id, r.pos): r.lemma for r in pretrained_lemmatization(spark, data).collect()}
    assert got.keys() == words.keys()
    known = {words[place]: lemma for place, lemma in got.items() if words[place] in listed}
    assert sum(listed[w] == lemma for w, lemma in known.items()) > 0.8 * len(known)
    assert any(lemma != words[place] for place, lemma in got.items() if words[place] not in listed)
