"""Remove long passages that an earlier document already has.

A suffix tree of the whole corpus would show every repeated passage, but fits no
machine. It is built in parts: suffixes are split by the words they begin with, and a
prefix that too many suffixes share is made longer until its group fits in memory. Each
group becomes a subtree; its internal nodes at least `window` words deep are repeats.

Most suffixes never meet another document. Each window of `window` words is therefore
filed under one short word run in it, the one with the smallest hash, which is the same
wherever the window stands. Runs that only one document has are dropped before any text moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.words import BLANK_SEPARATED, Words, index_words, text_slices, window_hashes

WINDOW = 50
GROUP_ROWS = 10_000
"""Suffix groups with more documents than this get a longer prefix."""

_SUFFIXES_AT_ONCE = 60_000


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of repeated passages.

    `docs` needs doc_id (an integer) and text; other columns are ignored. A word goes
    when some `window` consecutive words around it also stand in a document with a
    smaller doc_id. Returns per row doc_id, n_words, n_removed and kept: the remaining
    words, joined by one space. Null and blank texts have no words. Rows without a
    doc_id are neither compared nor changed; rows that share one are not compared with each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = rows.where("doc_id is not null").withColumn("version", F.xxhash64("text"))
    pieces = _pieces(named, _shared_runs(named, window), window)
    found = _repeats(pieces, window)
    cuts = (
        pieces.select("doc_id", "version", "at", "prefix", F.xxhash64("piece").alias("name"))
        .join(found, ["prefix", "name"])
        .select("doc_id", "version", "at", F.explode("runs").alias("run"))
        .where("run.earliest < doc_id")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct((F.col("at") + F.col("run.start")).alias("start"), (F.col("at") + F.col("run.end")).alias("end"))).alias("cuts"))
    )
    schema = "doc_id long, n_words long, n_removed long, kept string"
    none = F.lit(None).cast("array<struct<start:long,end:long>>")
    return (
        named.join(cuts, ["doc_id", "version"], "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(_cut(window), schema)
        .union(rows.where("doc_id is null").withColumn("cuts", none).mapInArrow(_cut(window), schema))
    )


def _run_words(window: int) -> int:
    return max(1, window // 3)


def _smallest_runs(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window inside a text: its first word, and place and hash of the run it is filed under."""
    k = _run_words(window)
    least = window_hashes(hashes, k)
    width, place = 1, np.arange(len(least))
    while width < window - k + 1:
        step = min(width, window - k + 1 - width)
        later = least[step:] < least[: len(least) - step]
        place = np.where(later, place[step:], place[: len(place) - step])
        least = np.where(later, least[step:], least[: len(least) - step])
        width += step
    at = np.flatnonzero(words.room()[: len(least)] >= window)
    return at, place[at], least[at]


def _shared_runs(named: DataFrame, window: int) -> DataFrame:
    """(doc_id, version, runs): of each document, the runs that other documents have too, and in how many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = index_words(part["text"], BLANK_SEPARATED)
                _, place, name = _smallest_runs(words, words.hashes(), window)
                new = np.flatnonzero(np.diff(place, prepend=-1))
                of = np.searchsorted(words.first, place[new], side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(of)), part["version"].take(pa.array(of)), pa.array(name[new].view(np.int64))],
                    ["doc_id", "version", "run"],
                )

    runs = named.mapInArrow(run, "doc_id long, version long, run long")
    shared = (
        runs.groupBy("run")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
        .where("first < last")
    )
    return (
        runs.join(shared.select("run", "n"), "run")
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("run", "n")).alias("runs"))
    )


def _pieces(named: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    """(prefix, piece, doc_id, version, at): text whose windows may be repeats, filed by prefix.

    `piece` is the text of consecutive windows that begin at word `at` and share `prefix`.
    """
    most = window - _run_words(window) + 1
    spreads = sorted({most, max(1, most // 3), max(1, most // 9), 1}, reverse=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = index_words(part["text"], BLANK_SEPARATED)
                hashes = words.hashes()
                at, place, name = _smallest_runs(words, hashes, window)
                wanted = part["runs"].flatten()
                known, rows = wanted.field("run").to_numpy().view(np.uint64), wanted.field("n").to_numpy()
                order = np.argsort(known)
                known, rows = known[order], rows[order]
                which = np.minimum(np.searchsorted(known, name), len(known) - 1)
                is_shared = known[which] == name
                at, place, rows = at[is_shared], place[is_shared], rows[which[is_shared]]
                # of the windows around a run, so many neighbours stay together
                level = np.minimum(np.searchsorted(GROUP_ROWS * 10 ** np.arange(len(spreads) - 1), rows), len(spreads) - 1)
                spread = np.array(spreads)[level]
                turn = (place - at) // spread
                new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(turn, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
                last = np.append(new[1:], len(at)) - 1
                prefix = np.zeros(len(new), np.uint64)
                for i, width in enumerate(spreads):
                    some = np.flatnonzero(level[new] == i)
                    if len(some):
                        prefix[some] = window_hashes(hashes, window - width + 1)[(place - turn * spread)[new[some]]]
                starts, ends = words.starts[at[new]].tolist(), words.ends[at[last] + window - 1].tolist()
                data = words.data.tobytes()
                of = np.searchsorted(words.first, at[new], side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(prefix.view(np.int64)),
                        pa.array([data[s:e] for s, e in zip(starts, ends)], pa.binary()),
                        part["doc_id"].take(pa.array(of)),
                        part["version"].take(pa.array(of)),
                        pa.array(at[new] - words.first[of]),
                    ],
                    ["prefix", "piece", "doc_id", "version", "at"],
                )

    joined = named.join(shared, ["doc_id", "version"])
    return joined.mapInArrow(run, "prefix long, piece binary, doc_id long, version long, at long")


def _repeats(pieces: DataFrame, window: int) -> DataFrame:
    """(prefix, name, runs): where in each different piece windows repeat, and the earliest document with them.

    Equal pieces are merged before they are gathered by prefix, so a passage that
    very many documents share arrives once.
    """
    different = pieces.groupBy("prefix", "piece").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    groups = different.repartition("prefix").sortWithinPartitions("prefix")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            yield _subtrees(group, window)

    runs = "runs array<struct<start:long,end:long,earliest:long>>"
    return groups.mapInArrow(run, f"prefix long, piece binary, {runs}").select("prefix", F.xxhash64("piece").alias("name"), "runs")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted rows again, some at a time, never cutting a prefix group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            prefix = part["prefix"].to_numpy()
            cut = int(np.searchsorted(prefix, prefix[-1]))
            if cut or (held and held[-1]["prefix"][-1].as_py() != prefix[0]):
                yield pa.concat_batches([*held, part.slice(0, cut)])
                held = []
            held.append(part.slice(cut))
    if held:
        yield pa.concat_batches(held)


def _subtrees(group: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The suffix trees of some prefix groups, as sorted suffixes and what neighbours have in common."""
    words = index_words(group["piece"], BLANK_SEPARATED)
    of = words.text_of()
    at = np.flatnonzero(words.room() >= window)
    _, letter = np.unique(words.hashes(), return_inverse=True)
    _, tree = np.unique(group["prefix"].to_numpy(), return_inverse=True)
    first, last = group["first"].to_numpy(), group["last"].to_numpy()
    earliest = np.empty(len(at), np.int64)
    letter = letter.astype(">u4")
    bounds = np.searchsorted(tree[of[at]], np.arange(tree.max(initial=-1) + 2))
    begin = 0
    while begin < len(at):
        # whole subtrees, as many as fit at once
        end = int(bounds[max(np.searchsorted(bounds, begin + _SUFFIXES_AT_ONCE, side="right") - 1, np.searchsorted(bounds, begin, side="right"))])
        some = at[begin:end]
        suffixes = np.empty((len(some), window + 1), ">u4")
        suffixes[:, 0] = tree[of[some]]
        suffixes[:, 1:] = np.lib.stride_tricks.sliding_window_view(letter, window)[some]
        order = np.argsort(suffixes.view(f"S{4 * (window + 1)}").ravel(), kind="stable")
        ordered = suffixes[order]
        common = (ordered[1:] == ordered[:-1]).cumprod(axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64) - 1
        # a node at least `window` words deep is a stretch of suffixes with so much in common
        nodes = np.concatenate(([0], np.flatnonzero(common < window) + 1))
        least = np.minimum.reduceat(first[of[some]][order], nodes)
        earliest[begin:end][order] = np.repeat(least, np.diff(np.append(nodes, len(some))))
        begin = end
    start = at - words.first[of[at]]
    edge = np.flatnonzero((np.diff(of[at], prepend=-1) != 0) | (np.diff(earliest, prepend=-1) != 0))
    stop = np.append(edge[1:], len(at)) - 1
    repeated = earliest[edge] < last[of[at[edge]]]
    edge, stop = edge[repeated], stop[repeated]
    runs = pa.StructArray.from_arrays(
        [pa.array(start[edge]), pa.array(start[stop] + window), pa.array(earliest[edge])], ["start", "end", "earliest"]
    )
    piece_of = of[at[edge]]
    each, counts = np.unique(piece_of, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [
            group["prefix"].take(pa.array(each)),
            group["piece"].take(pa.array(each)),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), runs),
        ],
        ["prefix", "piece", "runs"],
    )


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                n_words, n_removed, kept = [], [], []
                for text, cuts in zip(part["text"].cast(pa.binary()).to_pylist(), part["cuts"].to_pylist()):
                    words = (text or b"").split()
                    left, done = [], 0
                    for start, end in sorted((c["start"], c["end"]) for c in cuts or ()):
                        left += words[done:start]
                        done = max(done, end)
                    left += words[done:]
                    n_words.append(len(words))
                    n_removed.append(len(words) - len(left))
                    kept.append(b" ".join(left))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return run
