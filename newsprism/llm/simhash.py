"""Near copies of documents by SimHash, found through signatures with one bit left out."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.words import text_slices
from newsprism.operators.components import connected_components
from newsprism.sources.shared import materialized

SEED = 42
_FEW = 32
"""Buckets of up to so many fingerprints compare all their pairs at once."""


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    `docs` needs doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, fingerprint (long), component_id (the smallest doc_id of its
    group). Two fingerprints are linked when at most `max_bits` of their 64 bits
    differ. A null or blank text has fingerprint 0 and is linked like any other.
    Rows without a doc_id get a group too but never name one.
    """
    prints = materialized(fingerprints(docs, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(linked_fingerprints(distinct, max_bits))
    named = (
        distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    named = materialized(named)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint): bit b is set when it is set in over half of the shingles' hashes.

    Shingles are runs of `shingle_words` lower-cased words, repeats included; a
    shorter text is one shingle.
    """
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                prints = [_fingerprint(t, shingle_words) for t in part["text"].cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = map(slice, starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    digests = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, spans), repeat(SEED)))
    n = len(digests) // 8
    counts = np.zeros(64, np.int64)
    rows = np.frombuffer(digests, np.uint8).reshape(n, 8)
    for at in range(0, n, 1 << 16):
        counts += np.unpackbits(rows[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_bits` bits of each other.

    The 64 bits are cut into the fewest segments that leave one with at most one
    differing bit. Every segment is indexed once for each of its bits, with that bit
    left out, so two such fingerprints meet in at least one bucket. A bucket is
    verified bit by bit and gives links that keep its members connected, not all its pairs.
    """
    n_segments = max_bits // 2 + 1
    edges = [round(64 * i / n_segments) for i in range(n_segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        segment = (1 << high) - (1 << low)
        masks += [segment & ~(1 << bit) for bit in range(low, high)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    variants = F.array(*[F.struct(F.lit(i).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(signed)])
    buckets = (
        distinct.select("fingerprint", F.explode(variants).alias("at"))
        .select(F.xxhash64("at.bit", "at.rest").alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints in _whole_buckets(batches):
            a, b = _links(keys, prints, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long").distinct()


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted rows again, cut only between buckets."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, prints = batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][0][-1] != keys[0]):
            held.append((keys[:cut], prints[:cut]))
            yield np.concatenate([k for k, _ in held]), np.concatenate([p for _, p in held])
            held = []
        held.append((keys[cut:], prints[cut:]))
    if held:
        yield np.concatenate([k for k, _ in held]), np.concatenate([p for _, p in held])


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(first, len(keys)))
    room = np.repeat(np.where(sizes <= _FEW, first + sizes, 0), sizes) - np.arange(len(keys))
    found = [(prints[:0], prints[:0])]
    for gap in range(1, min(_FEW, int(sizes.max(initial=0)))):
        at = np.flatnonzero(room > gap)
        a, b = prints[at], prints[at + gap]
        near = np.bitwise_count(a ^ b) <= max_bits
        found.append((a[near], b[near]))
    for i in np.flatnonzero(sizes > _FEW):
        found.append(_forest(prints[first[i] : first[i] + sizes[i]], max_bits))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link for each fingerprint that is connected to an earlier one of the bucket."""
    left, roots, members = prints, [prints[:0]], [prints[:0]]
    while len(left):
        root, left = left[0], left[1:]
        reached = left[:0]
        ahead = np.array([root])
        while len(ahead) and len(left):
            some, ahead = ahead[:64], ahead[64:]
            near = (np.bitwise_count(left[:, None] ^ some) <= max_bits).any(axis=1)
            ahead = np.concatenate((ahead, left[near]))
            reached = np.concatenate((reached, left[near]))
            left = left[~near]
        roots.append(np.full(len(reached), root))
        members.append(reached)
    return np.concatenate(roots), np.concatenate(members)


def one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """`docs` with one document of each group of near copies: the one with the smallest doc_id.

    Rows that share a doc_id are one document and stay or go together. Rows without a
    doc_id can't be told apart and stay.
    """
    copies = near_copies(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
