"""Language identification by a sparse linear model on characters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.words import text_slices

BUCKETS = 1 << 14
MAX_EXAMPLES = 6_000
"""Bound of the sample the weights are fitted on; document frequencies cover all training documents."""
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_TEXTS_AT_ONCE = 64


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """Hashed counts of runs of one to three lower-cased characters, one row per text.

    White space separates words and counts as one character; it is also set before and after a text.
    """
    joined = [" " + " ".join((t or "").lower().split()) + " " for t in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), "<u4")
    of = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, [len(t) for t in joined])
    counts = np.zeros(len(texts) * BUCKETS, np.float32)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    name = np.zeros(len(codes), np.uint32)
    for width in (1, 2, 3):
        n = len(codes) - width + 1
        if n <= 0:
            break
        name = (name[:n] + codes[width - 1 :] + np.uint32(width)) * np.uint32(2654435761)
        same = of[:n] == of[width - 1 :]
        at = of[:n] + ((name ^ (name >> np.uint32(15))) * np.uint32(2246822519) >> shift)
        counts += np.bincount(at[same], minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    """Inverse document frequency of each bucket."""
    weights: np.ndarray
    """One column per language, mostly zeros."""
    temperature: float

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        return _weighted(gram_counts(texts), self.rarity)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; `und` and 0 without a letter."""
        names, scores = [], np.zeros(len(texts))
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            some = texts[at : at + _TEXTS_AT_ONCE]
            chances = _softmax(self.vectors(some) @ self.weights / self.temperature)
            for i, text in enumerate(some):
                known = bool(self.languages) and bool(_LETTER.search(text or ""))
                best = int(chances[i].argmax()) if known else -1
                names.append(self.languages[best] if known else UNKNOWN)
                scores[at + i] = chances[i, best] if known else 0.0
        return names, scores


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    out = np.log1p(counts) * rarity
    return out / np.maximum(np.sqrt((out**2).sum(axis=1, keepdims=True)), 1e-9)


def _softmax(z: np.ndarray) -> np.ndarray:
    if not z.shape[1]:
        return z
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`; null texts and texts without a letter are `und`."""
    rows, sent = docs.select("doc_id", "text"), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                names, scores = sent.value.predict(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def learn_languages(examples: DataFrame, seed: int = 0) -> LanguageModel:
    """Fit a model to `examples` (doc_id, text, lang); rows without a text or language are left out.

    Without any example the model calls every text `und`.
    """
    known = examples.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    n, rarity = _rarity(known)
    per_language = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(per_language)
    if not languages:
        return LanguageModel([], rarity, np.zeros((BUCKETS, 0), np.float32), 1.0)
    # the same number of examples of each language, as far as there are so many
    most = max(1, MAX_EXAMPLES // len(languages))
    share = F.create_map(*[F.lit(x) for lang, c in per_language.items() for x in (lang, min(1.0, most / c))])
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.where(place < share[F.col("lang")])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs, ids = batch["text"].to_pylist(), batch["lang"], batch["doc_id"]
            for at in range(0, len(texts), _TEXTS_AT_ONCE):
                rows = _weighted(gram_counts(texts[at : at + _TEXTS_AT_ONCE]), rarity)
                found = [np.flatnonzero(r) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(at, len(rows)),
                        langs.slice(at, len(rows)),
                        pa.array([f.astype("<u2").tobytes() for f in found]),
                        pa.array([r[f].astype("<f4").tobytes() for r, f in zip(rows, found)]),
                    ],
                    ["doc_id", "lang", "buckets", "values"],
                )

    id_type = known.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(vectors, f"doc_id {id_type}, lang string, buckets binary, values binary").collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["lang"], r["buckets"], r["values"]))
    data = [
        (np.frombuffer(r["buckets"], "<u2").astype(np.int64), np.frombuffer(r["values"], "<f4"), languages.index(r["lang"]))
        for r in rows
    ]
    np.random.default_rng(seed).shuffle(data)
    held = len(data) // 10
    weights = follow_the_leader(data[held:], len(languages))
    return LanguageModel(languages, rarity, weights, _temperature(data[:held], weights))


def _rarity(known: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and log(documents / documents with the bucket), over all of `known`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            texts = batch["text"].to_pylist()
            for at in range(0, len(texts), _TEXTS_AT_ONCE):
                total += (gram_counts(texts[at : at + _TEXTS_AT_ONCE]) > 0).sum(axis=0)
            n += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(n, total))], ["bucket", "n"])

    found = known.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = {r["bucket"]: r["n"] for r in found.collect()}
    n = counts.get(-1, 0)
    with_bucket = np.array([counts.get(b, 0) for b in range(BUCKETS)], np.float64)
    return n, np.log((1 + n) / (1 + with_bucket) + 0.01).clip(0.01).astype(np.float32)


def follow_the_leader(
    data: list[tuple[np.ndarray, np.ndarray, int]],
    n_languages: int,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = 3,
) -> np.ndarray:
    """Multinomial logistic regression, trained online by following the regularised leader.

    Each weight has its own step size. A weight stays zero until the gradients for it
    add up to more than `l1`; `l2` pulls the others towards zero.
    """
    pulls, squares = np.zeros((BUCKETS, n_languages)), np.zeros((BUCKETS, n_languages))

    def weights_at(at: np.ndarray | slice) -> np.ndarray:
        z = pulls[at]
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(squares[at])) / rate + l2), 0.0)

    for _ in range(epochs):
        for at, values, language in data:
            weights = weights_at(at)
            error = _softmax((values @ weights)[None, :])[0]
            error[language] -= 1
            slope = values[:, None] * error
            grown = squares[at] + slope**2
            pulls[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
    return weights_at(slice(None)).astype(np.float32)


def _temperature(data: list[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray) -> float:
    """What to divide the model's sums by so that its probabilities fit documents it was not fitted to."""
    if not data:
        return 1.0
    sums = np.stack([values @ weights[at] for at, values, _ in data])
    truth = np.array([language for _, _, language in data])
    candidates = np.geomspace(0.2, 20, 41)
    loss = [-np.log(_softmax(sums / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in candidates]
    return float(candidates[int(np.argmin(loss))])
