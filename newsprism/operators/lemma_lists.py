"""Lemmas, sentiment weights and words of names of whole articles, found without a row for each token.

An article keeps its row from text to features, so nothing is grouped or sorted. Every task
holds the dictionaries, which is why they must be small; the joins in `text` take any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions import text as tx

MAX_ENTRIES = 500_000
"""Larger dictionaries take too much memory, since each Python worker has its own copy."""
ARTICLES_AT_ONCE = 256

_TOKEN = "array<struct<sent_id: int, pos: int, {}: string>>"
SCHEMA = {
    "n_sentences": "long", "n_tokens": "long", "n_lemmas": "long", "n_known": "long",
    "lemma_rows": _TOKEN.format("lemma"), "vocab_rows": _TOKEN.format("token"), "s": "decimal(28,6)",
}


@dataclass(frozen=True)
class Dictionaries:
    stop_keys: frozenset[str]
    lemmas: dict[str, str]
    weights: dict[str, int]
    """In millionths."""
    names: frozenset[str]
    """Words of gazetteer phrases."""

    @classmethod
    def of(cls, stop_keys: DataFrame, lemmas: DataFrame, lexicon: DataFrame, names: DataFrame) -> "Dictionaries | None":
        """The tables as `Resources` has them; None if one is too large."""
        found = []
        for table in (stop_keys, lemmas, lexicon, names):
            rows = table.limit(MAX_ENTRIES + 1).toArrow()
            if rows.num_rows > MAX_ENTRIES:
                return None
            found.append([column.to_pylist() for column in rows.columns])
        weights = {term: int(weight.scaleb(6)) for term, weight in zip(*found[2]) if weight is not None}
        return cls(frozenset(found[0][0]), dict(zip(*found[1])), weights, frozenset(found[3][0]))

    def lemma(self, token: str) -> str | None:
        """None if the token has no letters or is a stop word."""
        word = token if token.isalpha() else "".join(c for c in token if category(c)[0] in "LM")
        if not word or word.lower() in self.stop_keys:
            return None
        lemma = self.lemmas.get(word)
        return word if lemma is None else lemma


def lemma_lists(texts: DataFrame, dictionaries: Dictionaries, wanted: Sequence[str] = tuple(SCHEMA)) -> DataFrame:
    """The `wanted` columns of SCHEMA for every row of `texts` (_id, text, ...), after its columns other than text."""
    sent = texts.sparkSession.sparkContext.broadcast(dictionaries)
    kept = [f for f in texts.schema if f.name != "text"]
    names = [*(f.name for f in kept), *wanted]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ARTICLES_AT_ONCE):
                part = batch.slice(at, ARTICLES_AT_ONCE)
                found = token_features(part["_tokens"], sent.value)
                yield pa.RecordBatch.from_arrays([found[c] if c in wanted else part[c] for c in names], names)

    tokens = F.transform(tx.sentence_pieces(F.col("text")), tx.token_array).alias("_tokens")
    types = [*(f"{f.name} {f.dataType.simpleString()}" for f in kept), *(f"{c} {SCHEMA[c]}" for c in wanted)]
    return texts.select(*(f.name for f in kept), tokens).mapInArrow(run, ", ".join(types))


def counted(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of the lengths, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def token_features(tokens: pa.ListArray, dictionaries: Dictionaries) -> dict[str, pa.Array]:
    """The columns of SCHEMA for articles given as lists of tokens per sentence."""
    n_articles, sentences = len(tokens), tokens.flatten()
    per_article, per_sentence = (x.value_lengths().to_numpy(zero_copy_only=False) for x in (tokens, sentences))
    article = np.repeat(np.repeat(np.arange(n_articles), per_article), per_sentence)
    sent_id, pos = np.repeat(counted(per_article), per_sentence), counted(per_sentence)
    encoded = sentences.flatten().dictionary_encode()
    code, forms = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()

    def lists(name: str, of_form: list[str | None], chosen: np.ndarray) -> pa.ListArray:
        ends = np.searchsorted(article[chosen], np.arange(n_articles + 1))
        words = pa.array(of_form, pa.string()).take(pa.array(code[chosen]))
        columns = [pa.array(sent_id[chosen], pa.int32()), pa.array(pos[chosen], pa.int32()), words]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["sent_id", "pos", name]))

    def count(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(article[chosen], minlength=n_articles)

    lemmas = [dictionaries.lemma(form) for form in forms]
    weights = [dictionaries.weights.get(lemma) for lemma in lemmas]
    kept, known, named = (
        np.flatnonzero(np.array(x, bool)[code])
        for x in ([x is not None for x in lemmas], [x is not None for x in weights], [x in dictionaries.names for x in forms])
    )
    sums = [0] * n_articles
    for at, form in zip(article[known].tolist(), code[known].tolist()):
        sums[at] += weights[form]
    n_known = count(known)
    return {
        "n_sentences": pa.array(per_article, pa.int64()),
        "n_tokens": pa.array(np.bincount(article, minlength=n_articles)),
        "n_lemmas": pa.array(count(kept)),
        "n_known": pa.array(n_known),
        "lemma_rows": lists("lemma", lemmas, kept),
        "vocab_rows": lists("token", forms, named),
        "s": pa.array([Decimal(x).scaleb(-6) if n else None for x, n in zip(sums, n_known)], pa.decimal128(28, 6)),
    }
