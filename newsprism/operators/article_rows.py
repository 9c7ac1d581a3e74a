"""Everything that enrichment finds in an article, found in the article's own row.

The row passes through one task from text to features, with whatever other columns it has,
so nothing is joined, grouped or stored on the way. Every task holds the dictionaries.
`lemma_lists` and `keywords` have the methods; the joins in `text`, `entities` and
`departments` give the same for dictionaries of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.functions import text as tx
from newsprism.operators.departments import AUTHOR, EXTRACTED, taxonomy_keys
from newsprism.operators.keywords import TOP_KEYWORDS, best_terms
from newsprism.operators.lemma_lists import ARTICLES_AT_ONCE, MAX_ENTRIES, Dictionaries, token_features

_WORDS = T.ArrayType(T.StringType())
FEATURES = {
    "n_tokens": T.LongType(), "n_lemmas": T.LongType(), "n_known": T.LongType(), "s": T.DecimalType(28, 6),
    "lemmatizer": _WORDS, "keywords_extracted": _WORDS, "entities": _WORDS,
    "by_author": _WORDS, "by_extracted": _WORDS, "departments": _WORDS,
}
"""by_author is null if the author gave no keyword list; departments are then those by_extracted."""
DEPARTMENT_FEATURES = {"by_author", "by_extracted", "departments"}


@dataclass(frozen=True)
class Phrases:
    names: frozenset[str]
    most_words: int

    @classmethod
    def of(cls, gazetteer: DataFrame) -> "Phrases | None":
        """Phrases of (phrase, n_words); None if there are too many."""
        rows = gazetteer.select("phrase", "n_words").limit(MAX_ENTRIES + 1).toArrow().to_pydict()
        if len(rows["phrase"]) > MAX_ENTRIES:
            return None
        return cls(frozenset(rows["phrase"]) - {None}, max((n for n in rows["n_words"] if n), default=0))

    def found(self, tokens: list[dict]) -> list[str]:
        """Names among an article's (sent_id, pos, token) in order, without those inside a longer one."""
        names, sentence, end = [], None, -1
        for i, first in enumerate(tokens):
            if first["sent_id"] != sentence:
                sentence, end = first["sent_id"], -1
            phrase, name, last = "", None, -1
            for n, token in enumerate(tokens[i : i + self.most_words]):
                if token["sent_id"] != sentence or token["pos"] != first["pos"] + n:
                    break
                phrase = f"{phrase} {token['token']}" if n else token["token"]
                if phrase in self.names:
                    name, last = phrase, token["pos"]
            if last > end:
                names.append(name)
                end = last
        return names


@dataclass(frozen=True)
class Departments:
    by_term: dict[tuple[str, str], list[str]]
    """Departments by (AUTHOR or EXTRACTED, term)."""

    @classmethod
    def of(cls, taxonomy: DataFrame) -> "Departments | None":
        """From (department, term); None if there are too many."""
        rows = taxonomy_keys(taxonomy).where("key is not null and department is not null").limit(MAX_ENTRIES + 1).toArrow()
        if rows.num_rows > MAX_ENTRIES:
            return None
        by_term: dict[tuple[str, str], list[str]] = {}
        for mode, key, department in zip(*(column.to_pylist() for column in rows.columns)):
            by_term.setdefault((mode, key), []).append(department)
        return cls(by_term)

    def found(self, mode: str, terms: list[str] | None) -> list[str] | None:
        return None if terms is None else sorted({d for term in terms for d in self.by_term.get((mode, term), ())})


def article_rows(
    articles: DataFrame, wanted: list[str], dictionaries: Dictionaries, phrases: Phrases, departments: Departments | None = None
) -> DataFrame:
    """The `wanted` columns for every row of `articles`: its own ones and FEATURES.

    `articles` needs text, and keywords for departments by author, which need `departments`.
    """
    kept = [c for c in wanted if c not in FEATURES]
    sent = articles.sparkSession.sparkContext.broadcast((dictionaries, phrases, departments))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ARTICLES_AT_ONCE):
                part = batch.slice(at, ARTICLES_AT_ONCE)
                found = _features(part, set(wanted), *sent.value)
                yield pa.RecordBatch.from_arrays([found[c] if c in FEATURES else part[c] for c in wanted], wanted)

    tokens = F.transform(tx.sentence_pieces(F.col("text")), tx.token_array).alias("_tokens")
    author = [F.col("keywords").alias("_keywords")] if {"by_author", "departments"} & set(wanted) else []
    types = {f.name: f.dataType for f in articles.schema} | FEATURES
    return articles.select(*kept, tokens, *author).mapInArrow(run, T.StructType([T.StructField(c, types[c]) for c in wanted]))


def _features(
    part: pa.RecordBatch, wanted: set[str], dictionaries: Dictionaries, phrases: Phrases, departments: Departments | None
) -> dict[str, pa.Array]:
    found = token_features(part["_tokens"], dictionaries)
    words = pa.list_(pa.string())
    rows = found["lemma_rows"]
    if "lemmatizer" in wanted:
        found["lemmatizer"] = pa.ListArray.from_arrays(rows.offsets, rows.values.field("lemma"))
    if wanted & {"keywords_extracted", "by_extracted", "departments"}:
        best = best_terms(rows, TOP_KEYWORDS)
        found["keywords_extracted"] = pa.ListArray.from_arrays(best.offsets, best.values.field("term"))
    if "entities" in wanted:
        found["entities"] = pa.array([phrases.found(tokens) for tokens in found["vocab_rows"].to_pylist()], words)
    if wanted & {"by_extracted", "departments"}:
        by_extracted = [departments.found(EXTRACTED, terms) for terms in found["keywords_extracted"].to_pylist()]
        found["by_extracted"] = pa.array(by_extracted, words)
    if wanted & {"by_author", "departments"}:
        by_author = [departments.found(AUTHOR, terms) for terms in part["_keywords"].to_pylist()]
        found["by_author"] = pa.array(by_author, words)
        if "departments" in wanted:
            found["departments"] = pa.array([x if a is None else a for a, x in zip(by_author, by_extracted)], words)
    return found
