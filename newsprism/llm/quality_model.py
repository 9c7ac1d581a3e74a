"""A quality classifier learnt from trusted good documents and unlabelled web text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.words import BLANK_SEPARATED, WordRule, index_words, text_slices

MAX_POSITIVES = 8_000
MAX_UNLABELLED = 16_000
"""Bounds of the samples the model is fitted on; everything else covers all documents."""

# Kinds of bytes: 0 other, 1 small letters, 2 capitals, 3 digits, 4 blanks, 5 stops, 6 other punctuation, 7 non-ASCII
_KIND = np.zeros(256, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[0x80:] = 1, 2, 3, 7
_KIND[[9, 10, 11, 12, 13, 32]] = 4
_KIND[list(b".,;:?'\"-()")] = 5
_KIND[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = 6
N_FEATURES = 512 + 5
_BATCH = 2000


@dataclass(frozen=True)
class QualityModel:
    """P(good) = 1 / (1 + e^-(features * weights + bias))."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(texts) @ self.weights + self.bias, -50, 50).astype(np.float64)))


def features(texts: pa.Array) -> np.ndarray:
    """What texts look like, whatever their language: one row each.

    Shares of runs of three bytes by kind of character, as square roots, and shares of
    words that repeat the one before, that are new in their text, and of long words.
    """
    words = index_words(texts, BLANK_SEPARATED)
    n = len(texts)
    out = np.zeros((n, N_FEATURES), np.float32)
    kinds = _KIND[words.data]
    if len(kinds) > 2:
        runs = kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:]
        of = np.repeat(np.arange(n) * 512, np.diff(words.offsets))[: len(runs)]
        counts = np.bincount(of + runs, minlength=512 * n).reshape(n, 512)
        out[:, :512] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    hashes, text_of, total = words.hashes(), words.text_of(), np.maximum(words.counts, 1)
    if len(hashes):
        again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])))
        order = np.lexsort((hashes, text_of))
        h, t = hashes[order], text_of[order]
        new = np.concatenate(([True], (h[1:] != h[:-1]) | (t[1:] != t[:-1])))
        length = words.ends - words.starts
        for i, (mask, of) in enumerate(((again, text_of), (new, t), (length > 20, text_of), (length < 2, text_of))):
            out[:, 512 + i] = np.bincount(of[mask], minlength=n) / total
    out[:, 516] = words.counts == 0
    return out * np.float32(4)


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row; null and blank texts are scored like any other."""
    rows, sent = docs.select("doc_id", "text"), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sent.value.scores(part["text"]))], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def good_only(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows of `docs` that score at least `least`, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(sent.value.scores(part["text"]) >= least))

    return docs.mapInArrow(run, docs.schema)


def learn_quality(docs: DataFrame, labels: DataFrame, prior: float | None = None, seed: int = 0) -> QualityModel:
    """Fit the model on rows of `labels` (doc_id, quality) that say 1, and on `docs` as unlabelled text.

    `prior` is the share of good documents in `docs`. By default it is estimated from
    the labels, as the share of ones; without any zero among them it must be given.
    Samples are bounded by MAX_POSITIVES and MAX_UNLABELLED and chosen by a hash of
    doc_id. Without a trusted document that has a text the model calls everything good.
    """
    known = labels.where("doc_id is not null and quality is not null")
    good, bad = known.agg(F.count(F.when(F.col("quality") == 1, 1)), F.count(F.when(F.col("quality") == 0, 1))).first()
    if prior is None:
        if good and not bad:
            raise ValueError("labels are all positive: give the share of good documents as prior")
        prior = good / max(good + bad, 1)
    trusted = known.where("quality = 1").select("doc_id").distinct()
    ids = _sample(trusted, good, MAX_POSITIVES, seed)
    positives = _features_of(docs.join(F.broadcast(ids), "doc_id", "left_semi"))
    unlabelled = _features_of(_sample(docs, docs.count(), MAX_UNLABELLED, seed + 1))
    if not len(positives) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES, np.float32), 50.0)
    return fit(positives, unlabelled, prior, seed)


def _sample(rows: DataFrame, n: int, most: int, seed: int) -> DataFrame:
    """About `most` of n rows, chosen by their doc_id alone."""
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) < F.lit((most << 40) // max(n, most)))


def _features_of(docs: DataFrame) -> np.ndarray:
    """Features of a bounded sample, on the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = features(part["text"])
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), part["doc_id"]], ["row", "doc_id"])

    found = docs.select("doc_id", "text").mapInArrow(run, f"row binary, doc_id {docs.schema['doc_id'].dataType.simpleString()}")
    rows = [bytes(r["row"]) for r in found.orderBy("doc_id", "row").collect()]
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, N_FEATURES)


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0, epochs: int = 200) -> QualityModel:
    """Minimise the non-negative unbiased risk of positives and unlabelled rows, with logistic loss.

    Unlabelled rows count as bad, less what the good ones among them add: prior times
    the loss of the positives as bad. That estimate can't be negative in truth; where a
    batch makes it so, the step goes back instead of fitting it further.
    """
    random = np.random.default_rng(seed)
    weights, speed, scale = (np.zeros(N_FEATURES + 1, np.float32) for _ in range(3))
    p, u = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (positives, unlabelled))
    n_batches, step = max(1, len(u) // _BATCH), 0

    def as_bad(rows: np.ndarray) -> tuple[float, np.ndarray]:
        z = np.clip(rows @ weights, -50, 50)
        return float(np.log1p(np.exp(z)).mean()), (1 / (1 + np.exp(-z))) @ rows / len(rows)

    for _ in range(epochs):
        for some_u in np.array_split(random.permutation(len(u)), n_batches):
            some_p = p[random.integers(0, len(p), _BATCH)]
            u_loss, u_slope = as_bad(u[some_u])
            p_loss, p_slope = as_bad(some_p)
            good_slope = -(1 / (1 + np.exp(np.clip(some_p @ weights, -50, 50)))) @ some_p / len(some_p)
            bad_slope = u_slope - prior * p_slope
            slope = (prior * good_slope + bad_slope if u_loss >= prior * p_loss else -bad_slope).astype(np.float32)
            step += 1
            speed = 0.9 * speed + 0.1 * slope
            scale = 0.999 * scale + 0.001 * slope**2
            weights = weights - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))
