"""How likely texts are, by a language model that has read the corpus.

A text counts as its words, lower-cased, and one end. Two models judge each word:

- The corpus model knows how often every word stands in the corpus.
- The attention model (`attention`) spells a word as subwords, so it judges any word, by
  what stands before it. It learns from every text, in many tasks.

The score mixes both: a word's probability is COMMON_SHARE of the corpus model's, for words
common enough for the table that all tasks hold, and the attention model's for the rest.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.attention import BLOCK, Scorer, Weights, inputs_and_targets, log_probabilities, new_weights, train, windows
from newsprism.llm.words import BLANK_SEPARATED, WordRule, index_words, lower_ascii, text_slices
from newsprism.sources.shared import materialized

SUBWORDS = 4096
"""How many ids of the given vocabulary are used, in its order: later ones join earlier ones."""
PART_WORDS = 640_000
"""About how many words a task learns from at a time."""
ROUNDS = 4
"""How often the weights that tasks have learnt side by side are averaged."""
LATER_RATE = 0.004
"""How fast weights change when learning goes on, at most."""
COMMON_WORDS = 500_000
"""How many words with their counts every task may hold; the counts of others are joined."""
COMMON_SHARE = 0.4
SMOOTHING = 0.1

_RULE = WordRule(BLANK_SEPARATED.inside, lower_ascii())
_END = 0
"""What the end of a text counts as among the hashes of words."""


@dataclass(frozen=True)
class Subwords:
    """Ids of subwords, those that begin a word first, from a table of ranks."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str, n: int = SUBWORDS) -> "Subwords":
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        return cls({piece: rank for piece, rank in ranks.items() if rank < n})

    @cached_property
    def _encoding(self):
        import tiktoken

        return tiktoken.Encoding("subwords", pat_str=r"(?s) ?[^ ]{1,32}", mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _places(self) -> np.ndarray:
        """The id of each rank. The end id is 0; continuing pieces start with a block of their own."""
        begins = np.zeros(max(self.ranks.values()) + 1, bool)
        for piece, rank in self.ranks.items():
            begins[rank] = piece[:1] == b" "
        places = np.cumsum(begins)
        return np.where(begins, places, self.first_blocks(int(places[-1])) * BLOCK + np.cumsum(~begins) - 1).astype(np.int32)

    @staticmethod
    def first_blocks(n_begin: int) -> int:
        return n_begin // BLOCK + 1

    @cached_property
    def n_first(self) -> int:
        """Blocks of ids that begin a word or end the text."""
        return self.first_blocks(sum(piece[:1] == b" " for piece in self.ranks))

    @property
    def n_ids(self) -> int:
        return int(self._places.max()) + 1

    def encode(self, words: list[bytes], ended: bool = True) -> np.ndarray:
        ids = self._places[self._encoding.encode_to_numpy((b" " + b" ".join(words)).decode("utf-8", "replace"))] if words else np.zeros(0, np.int32)
        return np.append(ids, np.int32(0)) if ended else ids


@dataclass(frozen=True)
class LanguageModel:
    subwords: Subwords
    scorer: Scorer
    common: np.ndarray
    """Hashes of common words, ascending."""
    counts: np.ndarray
    n_tokens: int
    n_distinct: int

    def log10_base(self, counts: np.ndarray) -> np.ndarray:
        """By the counts alone: log10 of the smoothed share of words that stand so often in the corpus."""
        return np.log10(counts + SMOOTHING) - np.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word, by its hash, stands in all texts, ends of texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, n = np.unique(index_words(part["text"], _RULE).hashes().view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(words, _END)), pa.array(np.append(n, part.num_rows))], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_language_model(docs: DataFrame, counts: DataFrame, ranks_path: str, steps: int = 1000) -> LanguageModel:
    """Train on all `docs`, whose `word_counts` are `counts`. `ranks_path`: a file of subwords and their ranks.

    The texts are dealt into parts. From the first part one task learns, in `steps` steps
    or more. The others are spread over rounds: each part's task goes on from the same
    weights, and the next round starts from the average of what all have learnt.
    """
    subwords = Subwords.load(ranks_path)
    by_size = counts.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(F.sum("n"), F.count("*"), F.min("n")).orderBy(F.desc("size")).collect()
    n_tokens, n_distinct = sum(r[1] for r in by_size), sum(r[2] for r in by_size)
    least = min((r[3] for r, held in zip(by_size, np.cumsum([r[2] for r in by_size])) if held <= COMMON_WORDS), default=1 << 62)
    common = counts.where(F.col("n") >= least).toArrow()
    order = np.argsort(common["word"].to_numpy())
    n_later = max(0, -(-n_tokens // PART_WORDS) - 1)
    texts = docs.select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_later + 1)).alias("part"))
    weights = _learnt(texts.where("part = 0"), F.lit(0), 1, subwords, new_weights(subwords.n_ids), steps, 0.01)
    for i in range(ROUNDS if n_later else 0):
        later = texts.where((F.col("part") > 0) & (F.col("part") % ROUNDS == i))
        weights = _learnt(later, F.floor(F.col("part") / ROUNDS), n_later // ROUNDS + 1, subwords, weights, 0, LATER_RATE * (1 - i / ROUNDS))
    return LanguageModel(subwords, Scorer.of(weights), common["word"].to_numpy()[order], common["n"].to_numpy()[order], n_tokens, n_distinct)


def _learnt(texts: DataFrame, task: Column, n_tasks: int, subwords: Subwords, weights: Weights, steps: int, rate: float) -> Weights:
    """The average of what tasks learn from their texts, each starting from `weights`."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [subwords.encode(split_words(t)) for t in sorted(t.as_py() or b"" for b in batches for t in b["text"].cast(pa.large_binary()))]
        if ids:
            learnt = train(weights, *inputs_and_targets(*windows(ids, 0)), steps, rate=rate)
            slices = _slices(np.concatenate([w.ravel() for w in learnt.values()]))
            n = np.full(len(slices), sum(map(len, ids)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(slices))), pa.array(n), pa.array([x.tobytes() for x in slices])], ["place", "n", "weights"])

    def average(group: pa.Table) -> pa.Table:
        of_tasks = np.stack([np.frombuffer(x.as_py(), np.float32) for x in group["weights"]])
        mean = np.average(of_tasks, axis=0, weights=group["n"].to_numpy()).astype(np.float32)
        return pa.table({"place": group["place"][:1], "weights": pa.array([mean.tobytes()])})

    found = texts.repartitionById(n_tasks, task.cast("int")).select("text").mapInArrow(fit, "place long, n long, weights binary")
    rows = found.groupBy("place").applyInArrow(average, "place long, weights binary").collect()
    if not rows:
        return weights
    flat = np.frombuffer(b"".join(r["weights"] for r in sorted(rows)), np.float32)
    ends = np.cumsum([w.size for w in weights.values()])
    return {name: x.reshape(w.shape) for (name, w), x in zip(weights.items(), np.split(flat, ends[:-1]))}


def _slices(flat: np.ndarray) -> list[np.ndarray]:
    """Short enough that one task can average a slice of many thousand tasks' weights."""
    return np.split(flat, range(4096, len(flat), 4096))


def scored(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of `docs`.

    `n_known` counts tokens that the corpus of `counts` has, `base_score` is the log10
    probability of the text by these counts alone, and `score` that by the whole model.
    Null and blank texts have one token, the end. Repeated rows and ids get a row each.
    """
    id_type, sent = docs.schema["doc_id"].dataType.simpleString(), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield _judge(sent.value, part)

    found = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, others array<struct<word: long, n: long>>"
    )
    found = materialized(found.withColumn("row", F.monotonically_increasing_id()))
    base = F.log10(F.coalesce("in_corpus", F.lit(0)) + SMOOTHING) - float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
    others = (
        found.select("row", F.inline("others"))
        .join(counts.withColumnRenamed("n", "in_corpus"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("in_corpus") > 0, F.col("n"))).alias("more_known"), F.sum(F.col("n") * base).alias("more_base"))
    )
    return found.join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def _judge(model: LanguageModel, part: pa.RecordBatch) -> pa.RecordBatch:
    """Both scores of each text as far as common words tell, and its other words."""
    texts = part["text"].cast(pa.large_binary())
    words = index_words(part["text"], _RULE)
    first = words.first + np.arange(len(words.first))
    tokens = np.insert(words.hashes().view(np.int64), words.first[1:], _END)
    counts = np.zeros(len(tokens), np.int64)
    if len(model.common):
        place = np.minimum(np.searchsorted(model.common, tokens), len(model.common) - 1)
        counts = np.where(model.common[place] == tokens, model.counts[place], 0)
    ids = [model.subwords.encode(split_words(t.as_py())) for t in texts]
    spelt = _spelt(model, ids)
    share = COMMON_SHARE / max(model.n_tokens, 1)
    score = np.log10(share * counts + (1 - share * model.counts.sum()) * np.exp(spelt))
    known = counts > 0
    base = np.where(known, model.log10_base(counts), 0)
    total = lambda x: np.add.reduceat(x, first[:-1]) if len(x) else x
    text_of = np.repeat(np.arange(part.num_rows), np.diff(first))[~known]
    others = tokens[~known]
    order = np.lexsort((others, text_of))
    others, text_of = others[order], text_of[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(others) != 0) | (np.diff(text_of) != 0)))[: len(others)])
    n_others = np.diff(np.append(new, len(others)))
    places = np.searchsorted(text_of[new], np.arange(part.num_rows + 1))
    return pa.RecordBatch.from_arrays(
        [
            part["doc_id"],
            pa.array(np.diff(first)),
            pa.array(total(known.astype(np.int64))),
            pa.array(total(base)),
            pa.array(total(score)),
            pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.StructArray.from_arrays([pa.array(others[new]), pa.array(n_others)], ["word", "n"])),
        ],
        ["doc_id", "n_tokens", "n_known", "base_score", "score", "others"],
    )


def _spelt(model: LanguageModel, ids: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each word's probability by its spelling, its end included; texts' ends are words.

    That a word is over shows in what follows: the probability that the next id begins
    a word belongs to the word before. Nothing else can stand at a text's start.
    """
    own, begins = log_probabilities(model.scorer, ids, 0, model.subwords.n_first)
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    at = np.flatnonzero(flat < model.subwords.n_first * BLOCK)
    if not len(at):
        return np.zeros(0)
    own = own.astype(np.float64)
    own[at] -= begins[at]
    out = np.add.reduceat(own, at)
    goes_on = flat[at] != 0
    out[goes_on] += begins[at[np.flatnonzero(goes_on) + 1]]
    return out
