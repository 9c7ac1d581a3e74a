from __future__ import annotations

import os
from collections import Counter
from math import log10

import numpy as np
import pytest

from newsprism.llm import attention
from newsprism.llm import language_model as lm
from newsprism.sources.shared import materialized


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_slopes_equal_differences():
    random = np.random.default_rng(0)
    weights = {name: w.astype(np.float64) for name, w in attention.new_weights(200, seed=1).items()}
    inputs, targets = attention.inputs_and_targets(*attention.windows([random.integers(0, 200, 150).astype(np.int32)], 199))
    _, slopes = attention._gradients(weights, inputs, targets)
    for name, w in weights.items():
        at = np.unravel_index(np.argsort(np.abs(slopes[name]).ravel())[-3], w.shape)
        loss = []
        for step in (1e-3, -1e-3):
            w[at] += step
            loss.append(attention._gradients(weights, inputs, targets)[0])
            w[at] -= step
        assert slopes[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-3, rel=0.02, abs=1e-6)


def test_training_and_scoring_agree():
    weights = attention.new_weights(300, seed=4)
    weights["distance"] += np.linspace(0, 2, attention.WINDOW, dtype=np.float32)
    ids = [np.random.default_rng(2).integers(0, 300, 333).astype(np.int32)]
    for scale in (1, 30):
        weights["query_key_value"] = weights["query_key_value"] * np.float32(scale)
        scorer = attention.Scorer.of(weights)
        loss, _ = attention._gradients(weights, *attention.inputs_and_targets(*attention.windows(ids, 0)))
        assert scorer.capped == (scale == 30)
        assert attention.log_probabilities(scorer, ids, 0, 1)[0].mean() == pytest.approx(-loss, rel=1e-4)


def test_every_id_is_scored_once_and_alike_in_any_company():
    weights = attention.Scorer.of(attention.new_weights(300, seed=2))
    random = np.random.default_rng(1)
    ids = [random.integers(0, 300, n).astype(np.int32) for n in (1, 31, 32, 33, 500)]
    together, _ = attention.log_probabilities(weights, ids, 0, 1)
    alone = [attention.log_probabilities(weights, [x], 0, 1)[0] for x in ids]
    assert len(together) == sum(map(len, ids))
    assert np.allclose(together, np.concatenate(alone), atol=1e-4)
    changed = ids[4].copy()
    changed[400] = (changed[400] + 1) % 300
    later = attention.log_probabilities(weights, [changed], 0, 1)[0]
    assert np.allclose(later[:400], alone[4][:400], atol=1e-5) and not np.allclose(later[401:], alone[4][401:], atol=1e-5)


def test_probabilities_of_all_next_ids_sum_to_one():
    weights = attention.Scorer.of(attention.new_weights(128, seed=3))
    start = np.array([5, 70, 9], np.int32)
    own = [attention.log_probabilities(weights, [np.append(start, np.int32(i))], 0, 1) for i in range(128)]
    assert sum(np.exp(x[0][-1]) for x in own) == pytest.approx(1, abs=1e-4)
    assert sum(np.exp(x[0][-1]) for x in own[:64]) == pytest.approx(np.exp(own[0][1][-1]), abs=1e-4)


@pytest.mark.parametrize("common", [500_000, 30, 0])
def test_scores_by_counts_equal_a_plain_count(spark, docs, texts, ranks, monkeypatch, common):
    """Whatever number of words the shared table holds, the others are joined."""
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    known = docs.where("doc_id % 4 > 0")
    counts = materialized(lm.word_counts(known))
    model = lm.learn_language_model(known, counts, ranks, steps=2)
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    corpus = Counter(w for i, t in enumerate(texts) if i * 3 % 4 for w in tokens(t))
    n, v = sum(corpus.values()), len(corpus)
    assert (model.n_tokens, model.n_distinct) == (n, v) and len(model.common) <= common
    got = {r.doc_id: r for r in lm.scored(docs, model, counts).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = sum(log10((corpus[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t))
        r = got[i * 3]
        assert (r.n_tokens, r.n_known) == (len(tokens(t)), sum(w in corpus for w in tokens(t)))
        assert r.base_score == pytest.approx(want, rel=1e-9) and r.score < 0


def test_the_model_learns_which_words_follow(spark, ranks):
    """Invented texts in which each word names the next one: shuffled, they are less likely."""
    rows, shuffled = [], []
    for i in range(400):
        random = np.random.default_rng(i)
        at, words = int(random.integers(12)), []
        for _ in range(60):
            words.append("sun moon tree house river stone bread light water green night table".split()[at])
            at = (at * 5 + 1) % 12 if random.random() < 0.9 else int(random.integers(12))
        rows.append((i, " ".join(words)))
        shuffled.append((i, " ".join(random.permutation(words))))
    data, other = (spark.createDataFrame(r, "doc_id long, text string") for r in (rows, shuffled))
    known = data.where("doc_id < 300")
    counts = materialized(lm.word_counts(known))
    model = lm.learn_language_model(known, counts, ranks, steps=150)
    good, bad = ({r.doc_id: r for r in lm.scored(d.where("doc_id >= 300"), model, counts).collect()} for d in (data, other))
    assert all(good[i].score > bad[i].score + 5 and good[i].score > good[i].base_score for i in good)


def test_every_text_is_learnt_from(spark, ranks, monkeypatch):
    """Texts that each have a word of their own, dealt to many tasks: what the model knows of every such word has changed."""
    monkeypatch.setattr(lm, "PART_WORDS", 20)
    subwords = lm.Subwords.load(ranks)
    own = [piece[1:].decode() for piece in subwords.ranks if piece[:1] == b" " and piece[1:].isalpha() and piece.islower()][:80]
    data = spark.createDataFrame([(i, f"the {word}") for i, word in enumerate(own)], "doc_id long, text string")
    weights = lm.learn_language_model(data, materialized(lm.word_counts(data)), ranks, steps=1).scorer.weights
    drawn = attention.new_weights(subwords.n_ids)
    used = np.unique(np.concatenate([subwords.encode([b"the", word.encode()]) for word in own]))
    moved = (weights["embedding"] != drawn["embedding"]).any(axis=1)
    assert len(own) == 80 and np.array_equal(np.flatnonzero(moved), used)


def test_odd_tables_have_scores(spark, no_docs, ranks):
    counts = materialized(lm.word_counts(no_docs))
    model = lm.learn_language_model(no_docs, counts, ranks, steps=1)
    assert lm.scored(no_docs, model, counts).count() == 0
    odd = spark.createDataFrame([(None, None, 1), (1, "", 1), (1, " \n", 1), (1, "x" * 3_000_000, 1)], "doc_id long, text string, n long")
    got = lm.scored(odd, model, counts).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 1, 2]
    assert all(r.base_score == 0 and r.n_known == 0 and r.score < 0 for r in got)
