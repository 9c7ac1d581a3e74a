"""Turn documents into token ids and keep them in compact files for training.

A token store is a folder of Parquet files. Each row is a segment: whole documents
in ascending order of doc_id, their lengths in ids, and all their ids coded by
`idcoder` in independent, checksummed blocks. Segments are numbered by (part,
segment), which is their order in the corpus. Spark's writer commits the files, so
lost executors leave no half-written segment, and any storage Spark writes to will do.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism.llm import idcoder
from newsprism.llm.words import text_slices

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

SEGMENT_IDS = 3_000_000
_CACHED_PIECES = 500_000
_LINES = 4096

# White space as Unicode defines it; Python's \s also holds four control characters.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANK = re.compile(f"[{_SPACE}]+")
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_SEGMENT = "part int, segment int, n_ids long, lengths array<int>, coded binary"


class IdEncoder:
    """Token ids of texts, exactly as the tokenizer file gives them.

    Byte-level tokenizers never join characters across the start of a word, so the
    ids of each piece between white space are looked up and only new pieces are
    encoded. Texts with an added token, which splits the text before words are told
    apart, are encoded whole, as are all texts of other tokenizers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        made = json.loads(self.tokenizer.to_str())
        split = made["pre_tokenizer"] or {}
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and made["normalizer"] is None
            and not any(re.search(f"[{_SPACE}]", t["content"]) or t["lstrip"] or t["rstrip"] for t in made["added_tokens"])
        )
        self.known: dict[str, bytes] = {}
        self.added = [t["content"] for t in made["added_tokens"]]
        self.break_id = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces without white space inside: many at once, on lines of their own."""
        found = []
        for at in range(0, len(pieces), _LINES):
            lines = pieces[at : at + _LINES]
            encoded = self.tokenizer.encode_batch_fast(["\n".join(lines)], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, "<u4")
            ends = [*np.flatnonzero(ids == self.break_id[0]).tolist(), len(ids)]
            raw = ids.tobytes()
            found += [raw[4 * s : 4 * e] for s, e in zip([0, *(e + 1 for e in ends)], ends)]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian 32-bit integers."""
        if not self.by_piece:
            return self._encode(texts)
        whole = [i for i, t in enumerate(texts) if any(a in t for a in self.added)]
        pieces = [_PIECE.findall(t) for t in texts]
        for i in whole:
            pieces[i] = []
        if len(self.known) > _CACHED_PIECES:
            self.known.clear()
        new = set().union(*pieces).difference(self.known)
        alone = [p for p in new if _BLANK.fullmatch(p)]
        self.known.update(zip(alone, self._encode(alone)))
        lines = list(new.difference(alone))
        self.known.update(zip(lines, self._encode_pieces(lines)))
        found = [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            found[i] = ids
        return found


@lru_cache(maxsize=1)
def _encoder(path: str) -> IdEncoder:
    return IdEncoder(path)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_ids: int = idcoder.BLOCK_IDS) -> None:
    """Encode every text (null: empty), end each document with `end_id`, and write the store.

    `docs` needs doc_id and text; other columns are ignored. Rows that share a doc_id
    are documents of their own, next to each other; those without one come first.
    """
    end = np.array([end_id], "<u4").tobytes()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        ids, doc_ids, segment = [], [], 0
        for batch in batches:
            for some in text_slices(batch):
                ids += [x + end for x in encoder.encode([t or "" for t in some["text"].to_pylist()])]
                doc_ids.append(some["doc_id"])
                if sum(map(len, ids)) >= 4 * SEGMENT_IDS:
                    yield _segment(part, segment, ids, doc_ids, block_ids)
                    ids, doc_ids, segment = [], [], segment + 1
        if ids:
            yield _segment(part, segment, ids, doc_ids, block_ids)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(run, f"{_SEGMENT}, doc_ids array<{id_type}>").write.parquet(path)


def _segment(part: int, segment: int, ids: list[bytes], doc_ids: list[pa.Array], block_ids: int) -> pa.RecordBatch:
    lengths = [len(x) // 4 for x in ids]
    coded = idcoder.encode(np.frombuffer(b"".join(ids), "<u4"), block_ids)
    names = pa.concat_arrays(doc_ids)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([part], pa.int32()),
            pa.array([segment], pa.int32()),
            pa.array([sum(lengths)], pa.int64()),
            pa.array([lengths], pa.list_(pa.int32())),
            pa.array([coded], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
        ],
        ["part", "segment", "n_ids", "lengths", "coded", "doc_ids"],
    )


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token store: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    `start` is the number of ids of all documents before it, `ids_crc32` the CRC-32 of
    its ids as little-endian 32-bit integers. A damaged block is an error.
    """
    store = spark.read.parquet(path)
    id_type = store.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = store.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
        .join(parts, "part")
        .select("part", "segment", (F.col("before") + F.col("inside")).alias("segment_start"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _documents(batch.slice(i, 1), with_ids)

    columns = f"part int, segment int, doc_id {id_type}, offset long, n_tokens long, ids_crc32 long"
    found = store.select("part", "segment", "lengths", "coded", "doc_ids").mapInArrow(
        run, columns + ", ids array<int>" * with_ids
    )
    return found.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )


def _documents(row: pa.RecordBatch, with_ids: bool) -> pa.RecordBatch:
    ids = np.ascontiguousarray(idcoder.decode(row["coded"][0].as_py()), "<u4")
    lengths = row["lengths"].flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    raw = memoryview(ids).cast("B")
    sums = [crc32(raw[4 * s : 4 * e]) for s, e in zip(starts.tolist(), ends.tolist())]
    n = len(lengths)
    columns = {
        "part": pa.array(np.full(n, row["part"][0].as_py(), np.int32)),
        "segment": pa.array(np.full(n, row["segment"][0].as_py(), np.int32)),
        "doc_id": row["doc_ids"].flatten(),
        "offset": pa.array(starts),
        "n_tokens": pa.array(lengths),
        "ids_crc32": pa.array(sums, pa.int64()),
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1:]).astype(np.int32)), pa.array(ids.view(np.int32)))
    return pa.RecordBatch.from_pydict(columns)
