"""Documents rearranged so that a model learns to fill in the middle, and back.

A text is cut at line ends into prefix, middle and suffix. The three parts, each behind its
mark, stand in one bytearray, and two neighbouring blocks change places by three reversals:
each block, then both together. The same rotation from the other side restores the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsprism.llm.words import text_slices

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_PIECE = 1 << 16


@dataclass(frozen=True)
class Infilling:
    """How to rearrange: `rate` percent of all texts, and of these `suffix_first` percent suffix first."""

    rate: int = 100
    suffix_first: int = 50
    seed: int = 7
    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"

    def __post_init__(self) -> None:
        marks = (self.prefix, self.suffix, self.middle)
        if len({m[:1] for m in marks} | {b""}) != 2 or len(set(marks)) != 3 or any(m.count(m[:1]) != 1 for m in marks):
            raise ValueError("marks must differ and begin with one character that stands nowhere else in them")


def reverse(data: np.ndarray) -> None:
    """Turn the array round in place, holding a small piece of it twice at most."""
    low, high = 0, len(data)
    while high - low > 1:
        n = min((high - low) // 2, _PIECE)
        piece = data[low : low + n][::-1].copy()
        data[low : low + n] = data[high - n : high][::-1]
        data[high - n : high] = piece
        low, high = low + n, high - n


def rotate(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Let buffer[start:border] and buffer[border:end] change places."""
    data = np.frombuffer(buffer, np.uint8)
    for part in (data[start:border], data[border:end], data[start:end]):
        reverse(part)


def rearrange(text: bytes, doc_id: object, how: Infilling) -> tuple[int, str, int | None, int | None, bytes]:
    """(lines, form, prefix characters, middle characters, output) of one text."""
    line_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if len(text) and not text.endswith(b"\n"):
        line_ends = np.append(line_ends, len(text))
    n = len(line_ends)
    digest = sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, whether, form = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= how.rate or any(mark in text for mark in (how.prefix, how.suffix, how.middle)):
        return n, PLAIN, None, None, text
    a, b = (int(line_ends[cut - 1]) if cut else 0 for cut in sorted((one % (n + 1), two % (n + 1))))
    out = bytearray(text)
    out[b:b] = how.suffix
    out[a:a] = how.middle
    out[0:0] = how.prefix
    middle, suffix = a + len(how.prefix), b + len(how.prefix) + len(how.middle)
    suffix_first = form % 100 < how.suffix_first
    rotate(out, 0 if suffix_first else middle, suffix, len(out))
    return n, SUFFIX_FIRST if suffix_first else PREFIX_FIRST, _characters(text[:a]), _characters(text[a:b]), bytes(out)


def restore(output: bytes, form: str, how: Infilling) -> bytes:
    """The text that `rearrange` was given."""
    if form == PLAIN:
        return output
    out = bytearray(output)
    moved = output.index(how.suffix)
    rotate(out, moved, output.index(how.prefix if form == SUFFIX_FIRST else how.middle), len(out))
    for mark in (how.suffix, how.middle, how.prefix):
        at = out.index(mark)
        del out[at : at + len(mark)]
    return bytes(out)


def _characters(text: bytes) -> int:
    return int(((np.frombuffer(text, np.uint8) & 0xC0) != 0x80).sum())


def infilled(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of `docs` (doc_id, text).

    n counts lines; both character counts are null for plain texts. Null texts count as
    empty, and empty texts and those that hold a mark stay plain. The cuts depend on
    doc_id alone, so a rerun agrees, rows that share an id are cut alike, and a null id
    is an id of its own. Texts are handled whole, a long one alone.
    """

    def each(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part["text"].cast(pa.large_binary()).fill_null(b"")
        rows = [rearrange(t.as_py(), i.as_py(), how) for t, i in zip(texts, part["doc_id"])]
        n, form, prefix, middle, output = zip(*rows)
        return [part["doc_id"], pa.array(n), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), _strings(output)]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _mapped(docs.select("doc_id", "text"), each, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string", "text")


def restored(rows: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """The result of `infilled` with one more column, `text`: the exact text, rebuilt from output and form."""

    def each(part: pa.RecordBatch) -> list[pa.Array]:
        texts = [restore(o.as_py(), f.as_py(), how) for o, f in zip(part["output"].cast(pa.large_binary()), part["form"])]
        return [*part.columns, _strings(texts)]

    return _mapped(rows, each, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", text string", "output")


def _strings(texts: list[bytes] | tuple[bytes, ...]) -> pa.Array:
    return pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string())


def _mapped(rows: DataFrame, each: Callable[[pa.RecordBatch], list[pa.Array]], schema: str, text: str) -> DataFrame:
    names = [column.split(" ")[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                yield pa.RecordBatch.from_arrays(each(part), names)

    return rows.mapInArrow(run, schema)
