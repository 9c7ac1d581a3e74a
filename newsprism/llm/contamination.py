"""Find and remove passages of benchmark items in documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.words import PLAIN_LOWER, Words, index_words, text_slices, window_hashes
from newsprism.sources.shared import materialized

WINDOW = 13
BROADCAST_BYTES = 16_000_000
"""Benchmark text in one broadcast; a larger benchmark is searched for in several."""

MARKS = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document stand in a passage of a benchmark item.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are
    ignored. A passage is `window` consecutive words of an item, lower-cased and
    without punctuation; a shorter item counts whole. Returns per document doc_id,
    n_words, n_hit (words inside passages), spans (word positions, end excluded),
    items (ids of items found, sorted). Null and blank texts have no words, and
    items without words or without an id are never reported as items, though the
    passages of an item without an id count as hit.
    """
    rows, parts = docs.select("doc_id", "text"), _broadcasts(benchmark)
    if len(parts) > 1:
        rows = materialized(rows.withColumn("row", F.monotonically_increasing_id()))
    return _found(rows, parts, window).select("doc_id", "n_words", _covered("spans").alias("n_hit"), "spans", "items")


def _found(rows: DataFrame, parts: list[list[tuple[str | None, str]]], window: int) -> DataFrame:
    """The columns of `rows` besides text, and MARKS from all parts; for several parts, `row` must name each row."""
    others = rows.drop("text")
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others.schema), MARKS])
    found = [rows.mapInArrow(_marks(rows, part, window), schema) for part in parts]
    if len(found) == 1:
        return found[0]
    return (
        reduce(DataFrame.union, found)
        .groupBy("row")
        .agg(
            *[F.first(c).alias(c) for c in others.columns if c != "row"],
            F.max("n_words").alias("n_words"),
            _joined(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    )


def _joined(spans: Column) -> Column:
    """Sorted spans, with those that touch or overlap made one."""

    def add(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        touches = (F.size(done) > 0) & (s["start"] <= last["end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(
            F.concat(done, F.array(s))
        )

    return F.aggregate(spans, F.array().cast("array<struct<start:long,end:long>>"), add)


def _covered(spans: str) -> Column:
    """Positions inside the spans, which do not overlap."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def decontaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = 0.05, remove: str = "documents"
) -> DataFrame:
    """`docs` without contamination; all columns stay as they are.

    remove="documents" drops a document when at least `min_share` of its words stand
    in benchmark passages; remove="spans" keeps every document and cuts those words
    out of its text. Documents without a hit are never touched.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    parts = _broadcasts(benchmark)
    if len(parts) == 1:
        return docs.mapInArrow(_cleaner(docs, parts[0], window, min_share, remove), docs.schema)
    rows = materialized(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    texts = rows.select("row", "doc.text")
    hit = _found(texts, parts, window).where("size(spans) > 0").select("row", "n_words", "spans")
    if remove == "documents":
        bad = hit.where(_covered("spans") / F.col("n_words") >= min_share)
        return rows.join(bad, "row", "left_anti").select("doc.*")
    cut = texts.join(hit, "row").mapInArrow(_cut_spans, "row long, cut string")
    text = F.coalesce("cut", "doc.text").alias("text")
    return rows.join(cut, "row", "left").select(*[text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def _broadcasts(benchmark: DataFrame) -> list[list[tuple[str | None, str]]]:
    """The items in lists of at most BROADCAST_BYTES of text (or one item)."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    parts: list[list[tuple[str | None, str]]] = [[]]
    size = 0
    for item_id, text in items.toLocalIterator():
        if size and size + len(text) > BROADCAST_BYTES:
            parts.append([])
            size = 0
        parts[-1].append((item_id, text))
        size += len(text)
    return parts


@dataclass(frozen=True)
class Passages:
    """The windows of one length, sorted by hash."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    may_hold: np.ndarray
    """Whether a window's hash begins with these 20 bits: a quick test before the search."""


def _passages(words: Words, window: int) -> list[Passages]:
    hashes, item_of = words.hashes(), words.text_of()
    length_of = np.minimum(words.counts, window)
    found = []
    for length in np.unique(length_of[length_of > 0]).tolist():
        names = window_hashes(hashes, length)
        at = np.flatnonzero((length_of[item_of] == length)[: len(names)] & (words.room()[: len(names)] >= length))
        at = at[np.argsort(names[at], kind="stable")]
        may_hold = np.zeros(1 << 20, bool)
        may_hold[names[at] >> np.uint64(44)] = True
        found.append(Passages(length, names[at], item_of[at], at, may_hold))
    return found


def _hits(doc: Words, passages: list[Passages], known: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and item of every passage that stands in the documents."""
    hashes, room = doc.hashes(), doc.room()
    found = []
    for p in passages:
        names = window_hashes(hashes, p.length)
        at = np.flatnonzero(p.may_hold[names >> np.uint64(44)] & (room[: len(names)] >= p.length))
        low = np.searchsorted(p.hashes, names[at], side="left")
        n = np.searchsorted(p.hashes, names[at], side="right") - low
        at, which = np.repeat(at, n), np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        same = [
            _words(doc, i, p.length) == _words(known, j, p.length) for i, j in zip(at.tolist(), p.starts[which].tolist())
        ]
        at, which = at[same], which[same]
        found.append((at, at + p.length, p.items[which]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _words(words: Words, at: int, n: int) -> list[bytes]:
    return [words.data[s:e].tobytes() for s, e in zip(words.starts[at : at + n], words.ends[at : at + n])]


def _scanner(docs: DataFrame, items: list[tuple[str | None, str]], window: int):
    """A function from texts to (their words, hits), with the items sent to each executor once."""
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def prepare():
        known = index_words(pa.array([text for _, text in sent.value], pa.string()), PLAIN_LOWER)
        passages = _passages(known, window)

        def scan(texts: pa.Array):
            doc = index_words(texts, PLAIN_LOWER)
            return doc, _hits(doc, passages, known)

        return scan, [item_id for item_id, _ in sent.value]

    return prepare


def _marks(docs: DataFrame, items: list[tuple[str | None, str]], window: int):
    prepare = _scanner(docs, items, window)
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, names = prepare()
        for batch in batches:
            for part in text_slices(batch):
                doc, (starts, ends, item) = scan(part["text"])
                spans: list[list] = [[] for _ in range(part.num_rows)]
                seen: list[set] = [set() for _ in range(part.num_rows)]
                of = np.searchsorted(doc.first, starts, side="right") - 1
                base = doc.first[of]
                for t, s, e, i in zip(of.tolist(), (starts - base).tolist(), (ends - base).tolist(), item.tolist()):
                    spans[t].append((s, e))
                    seen[t].add(names[i])
                yield pa.RecordBatch.from_arrays(
                    [
                        *[part[c] for c in others],
                        pa.array(doc.counts),
                        pa.array([_merged(x) for x in spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array([sorted(x - {None}) for x in seen], pa.list_(pa.string())),
                    ],
                    [*others, "n_words", "spans", "items"],
                )

    return run


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _cleaner(docs: DataFrame, items: list[tuple[str | None, str]], window: int, min_share: float, remove: str):
    prepare = _scanner(docs, items, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, _ = prepare()
        for batch in batches:
            for part in text_slices(batch):
                doc, (starts, ends, _) = scan(part["text"])
                edge = np.bincount(starts, minlength=len(doc.starts) + 1) - np.bincount(ends, minlength=len(doc.starts) + 1)
                hit = np.cumsum(edge)[:-1] > 0
                n_hit = np.bincount(doc.text_of()[hit], minlength=part.num_rows)
                if remove == "documents":
                    yield part.filter(pa.array((n_hit == 0) | (n_hit / np.maximum(doc.counts, 1) < min_share)))
                    continue
                texts = part["text"].to_pylist()
                for t in np.flatnonzero(n_hit).tolist():
                    texts[t] = _cut(texts[t], part["text"][t : t + 1], hit[doc.first[t] : doc.first[t + 1]])
                where = part.schema.get_field_index("text")
                yield part.set_column(where, part.schema.field(where), pa.array(texts, part["text"].type))

    return run


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for i, (text, n, spans) in enumerate(zip(*(batch[c].to_pylist() for c in ("text", "n_words", "spans")))):
            hit = np.zeros(n, bool)
            for span in spans:
                hit[span["start"] : span["end"]] = True
            texts.append(_cut(text, batch["text"][i : i + 1], hit))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "cut"])


def _cut(text: str, alone: pa.Array, hit: np.ndarray) -> str:
    """The text without its hit words and what stands between two of them."""
    words, raw = index_words(alone, PLAIN_LOWER), text.encode()
    kept, at = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    for first, end in edges.reshape(-1, 2).tolist():
        kept.append(raw[at : words.starts[first]])
        at = words.ends[end - 1]
    return b"".join([*kept, raw[at:]]).decode()
