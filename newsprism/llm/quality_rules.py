"""Filter documents by rules, the ones that reject most for their cost first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.words import BLANK_SEPARATED, WordRule, Words, byte_table, index_words, mixed, text_slices, window_hashes


def _marked(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _marked("#*$%&|<>")
CAPITALS = _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SMALL = _marked("abcdefghijklmnopqrstuvwxyz")
LETTERS = CAPITALS | SMALL | (np.arange(256) >= 0x80)
OTHER_SCRIPTS = np.arange(256) >= 0xC0
"""First bytes of characters beyond ASCII, nearly all of them letters."""
_MAYBE_UNSPACED = (np.arange(256) >= 0xE0) & (np.arange(256) <= 0xE9)
"""First bytes of U+0800 to U+9FFF, which hold the scripts that set no blanks between words."""
_CHARACTER_STARTS = byte_table([(0x80, 0xBF)])
_LINES = WordRule(byte_table([(0x0A, 0x0A)]))


@dataclass(frozen=True)
class Rule:
    """`rejects` gets the words of some texts and says which of them to reject."""

    name: str
    rejects: Callable[[Words], np.ndarray]


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _words_with(words: Words, table: np.ndarray) -> np.ndarray:
    """How many words of each text hold a marked byte."""
    at = np.flatnonzero(table[words.data])
    holds = np.searchsorted(at, words.ends) > np.searchsorted(at, words.starts)
    return np.bincount(words.text_of()[holds], minlength=len(words.first) - 1)


def _odd_length(words: Words) -> np.ndarray:
    """Words are very short or long on average. Where most characters may be of a script without blanks, none are too long."""
    characters = _word_characters(words)
    mean = _shares(characters, words.counts)
    return (mean < 2) | (mean > 25) & (2 * words.bytes_where(_MAYBE_UNSPACED) <= characters)


def _word_characters(words: Words) -> np.ndarray:
    return words.bytes_where(_CHARACTER_STARTS) - words.bytes_where(~BLANK_SEPARATED.inside)


RULES = (
    Rule("symbols", lambda w: _shares(w.bytes_where(SYMBOLS), w.counts) > 0.25),
    Rule("capitals", lambda w: w.bytes_where(CAPITALS) > w.bytes_where(SMALL | OTHER_SCRIPTS)),
    Rule("no_letters", lambda w: _shares(_words_with(w, LETTERS), w.counts) < 0.7),
    Rule("word_length", _odd_length),
    Rule("repeated_lines", lambda w: 2 * duplicate_lines(w) > _line_keys(w)[1]),
    Rule("few_different_words", lambda w: _shares(_distinct(w.hashes(), w), w.counts) < 0.1 * np.minimum(1, 1000 / np.maximum(w.counts, 1))),
)


def _distinct(values: np.ndarray, words: Words) -> np.ndarray:
    keys, of = _by_text(values, words.text_of())
    return np.bincount(of[np.unique(keys, return_index=True)[1]], minlength=len(words.first) - 1)


def _by_text(values: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names that are equal only where value and text are."""
    return mixed(values + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), text_of


def _line_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A name for every line that has a word, and how many such lines each text has."""
    inside = _LINES.inside[words.data]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    at = words.offsets[words.offsets < len(inside)]
    before[at] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.searchsorted(words.starts, np.append(starts[1:], len(words.data))) - np.searchsorted(words.starts, starts)
    starts = starts[ends > 0]
    after = np.append(inside, False)
    after[words.offsets] = False
    stops = np.flatnonzero(~after)
    lines = Words(words.data, starts, stops[np.searchsorted(stops, starts, side="right")], words.first, words.offsets)
    text_of = np.searchsorted(words.offsets, starts, side="right") - 1
    return _by_text(lines.hashes(), text_of)[0], np.bincount(text_of, minlength=len(words.first) - 1)


def duplicate_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    keys, n_lines = _line_keys(words)
    text_of = np.repeat(np.arange(len(n_lines)), n_lines)
    return n_lines - np.bincount(text_of[np.unique(keys, return_index=True)[1]], minlength=len(n_lines))


def repeated_words(words: Words, window: int = 3) -> np.ndarray:
    """Words inside runs of `window` words that their text has twice or more, the first included."""
    names = window_hashes(words.hashes(), window)
    at = np.flatnonzero(words.room()[: len(names)] >= window)
    _, which, n = np.unique(_by_text(names[at], words.text_of()[at])[0], return_inverse=True, return_counts=True)
    again = at[n[which] > 1]
    edge = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + window, -1)
    covered = np.cumsum(edge[:-1]) > 0
    return np.bincount(words.text_of()[covered], minlength=len(words.first) - 1)


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Statistics of every document and whether the rules keep it.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept. A document
    with fewer than `min_words` words (so every null or blank text), or with more than
    `max_repeated` of them in repeated phrases, has base_failed. The other rules see
    only what is still kept when their turn comes; the order changes the cost, never the verdict.
    """
    order = cheapest_first(docs, rules)
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = index_words(part["text"], BLANK_SEPARATED)
                repeated = repeated_words(words)
                failed = (words.counts < min_words) | (_shares(repeated, words.counts) > max_repeated)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        *map(pa.array, (words.counts, _word_characters(words), words.bytes_where(SYMBOLS), duplicate_lines(words), repeated)),
                        pa.array(failed),
                        pa.array(cascade(part["text"], ~failed, order)),
                    ],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean",
    )


def cascade(texts: pa.Array, kept: np.ndarray, rules: list[Rule]) -> np.ndarray:
    """`kept` without the texts that a rule rejects; a rejected text is not looked at again."""
    kept = kept.copy()
    words = None
    for rule in rules:
        at = np.flatnonzero(kept)
        if not len(at):
            break
        if words is None or len(words.first) - 1 > 1.1 * len(at):
            known, words = at, index_words(texts.take(pa.array(at)), BLANK_SEPARATED)
        kept[known[rule.rejects(words)]] = False
    return kept


def cheapest_first(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 2000) -> list[Rule]:
    """The rules by documents rejected per second, measured on about `sample_rows` documents."""
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.lit((sample_rows << 40) // max(docs.count(), sample_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds = np.zeros(len(rules), np.int64), np.zeros(len(rules))
        for batch in batches:
            for part in text_slices(batch):
                words = index_words(part["text"], BLANK_SEPARATED)
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[i] += rule.rejects(words).sum()
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": np.arange(len(rules)), "rejected": rejected, "seconds": seconds})

    measured = docs.select("doc_id", "text").where(share).select("text").mapInArrow(measure, "rule long, rejected long, seconds double")
    value = {
        r["rule"]: r["rejected"] / max(r["seconds"], 1e-9)
        for r in measured.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()
    }
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-value.get(i, 0.0), i))]
