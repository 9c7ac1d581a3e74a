"""What each of several filters removes, in every order they could be applied in.

A document leaves at the first filter it fails. With 0 for a filter it fails and infinity
for others, and each filter's place in an order, the step at which it leaves is the
smallest sum of both: a matrix product with minimum and plus. Documents that fail the same
filters leave together, so orders are tried on counts, not on documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.words import text_slices

TEXT_FILTERS = "ABCD"
COPIES = "E"
"""The filter that a document fails if one with a smaller doc_id has the same text."""

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"


def failed_text_filters(text: bytes) -> int:
    """Which of the text filters the text fails: bit i for the i-th.

    A: under 200 words. B: fewer than half of the words differ. C: over 3% capital ASCII
    letters. D: holds one of # $ % & * |
    """
    words = text.split()
    characters = len(text.decode("utf-8", "replace"))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > 3 * characters) << 2
        | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3
    )


def counted_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents of each language by the set of filters they fail.

    `failed` has bit i for the i-th of TEXT_FILTERS + COPIES. `good` and `toxic` count those
    that `labels` (doc_id, quality, toxic) marks 1; where an id has several labels, one
    mark is enough. Null texts count as empty, a null lang as the part "". Rows that share
    the smallest id are no copies of each other; a null id counts as larger than any other.
    Texts are compared by their SHA-256. Copies are counted by language before they meet,
    so a text that stands in a third of all rows makes a few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                failed = [failed_text_filters(t.as_py()) for t in part["text"].cast(pa.large_binary())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["part"], part["digest"], pa.array(failed, pa.int32())], names)

    names = ["doc_id", "part", "digest", "failed"]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("quality", "toxic")))
    rows = rows.mapInArrow(run, f"{types}, failed int").join(marks, "doc_id", "left")
    sums = [F.count("*").alias("n"), F.sum("quality").alias("good"), F.sum("toxic").alias("toxic")]
    by_id = rows.groupBy("doc_id", "digest", "part", "failed").agg(*sums)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    each = ["n", "good", "toxic"]
    copies = by_id.groupBy("digest", "part", "failed").agg(
        F.min(F.struct(first.alias("id"), *each)).alias("first"), *(F.sum(c).alias(c) for c in each)
    )
    original = F.min("first.id").over(Window.partitionBy("digest"))
    copies = copies.withColumn("holds_original", F.col("first.id") == original)
    apart = F.array(
        F.struct("failed", *(F.when(F.col("holds_original"), F.col(f"first.{c}")).alias(c) for c in each)),
        F.struct(
            F.col("failed").bitwiseOR(F.lit(1 << len(TEXT_FILTERS))).alias("failed"),
            *((F.coalesce(c, F.lit(0)) - F.when(F.col("holds_original"), F.coalesce(f"first.{c}", F.lit(0))).otherwise(0)).alias(c) for c in each),
        ),
    )
    return copies.select("part", F.inline(apart)).groupBy("part", "failed").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in each))


def removals(counts: DataFrame, filters: str = TEXT_FILTERS + COPIES) -> DataFrame:
    """What happens at every step of every order of `filters`, for each part of `counts`.

    One row per part, filter_order and step (from 1). removed: documents that leave here;
    kept: those left after it; redundant: those that fail this filter but left earlier;
    unique_fails: those that fail this filter only; good_lost and toxic_lost: removed ones
    with that mark; shapley: what this filter removes, summed over all orders. The number
    of orders is the factorial of that of the filters.
    """
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        table = steps_of_orders(rows["failed"].to_numpy(), rows[["n", "good", "toxic"]].to_numpy(np.int64), len(filters))
        orders = ["".join(order) for order in permutations(filters)]
        out = pd.DataFrame({name: table[name].ravel() for name in names})
        out.insert(0, "step", np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)))
        out.insert(0, "filter_order", np.repeat(orders, len(filters)))
        out.insert(0, "part", rows["part"].iloc[0])
        return out

    return counts.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))


def steps_of_orders(failed: np.ndarray, weights: np.ndarray, n_filters: int) -> dict[str, np.ndarray]:
    """The columns of `removals`, each (orders, steps), from sets of failed filters and the
    weights (sets, 3) of documents, good ones and toxic ones."""
    fails = (failed[:, None] >> np.arange(n_filters) & 1).astype(bool)
    orders = np.array(list(permutations(range(n_filters))))
    place = np.argsort(orders, axis=1)
    leaves = (np.where(fails, 0, n_filters)[:, None, :] + place[None, :, :]).min(axis=2)
    leaves = np.minimum(leaves, n_filters)
    lost = np.zeros((len(orders), n_filters + 1, 3), np.int64)
    np.add.at(lost, (np.arange(len(orders))[None, :], leaves), weights[:, None, :])
    removed = lost[:, :n_filters, 0]
    failing = (fails * weights[:, :1]).sum(axis=0)[orders]
    only = (fails * (fails.sum(axis=1) == 1)[:, None] * weights[:, :1]).sum(axis=0)[orders]
    shapley = np.zeros(n_filters, np.int64)
    np.add.at(shapley, orders, removed)
    return {
        "kept": weights[:, 0].sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": failing - removed,
        "unique_fails": only,
        "good_lost": lost[:, :n_filters, 1],
        "toxic_lost": lost[:, :n_filters, 2],
        "shapley": shapley[orders],
    }
