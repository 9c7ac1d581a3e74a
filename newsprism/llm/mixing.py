"""Mix document sources to target weights, measured in words."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.sources.shared import materialized

WORD = "[^\\x20\\x09-\\x0D]+"
_SLICES = 1024
"""Documents of one source and length are ranked in so many independent parts."""


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """(source, weight) for every source of `docs`: the weights of `cycle` in turn, sources in order, null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    at = F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle))) + 1
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, cycle)), at).alias("weight"))


def mixed(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it; columns as in `docs`.

    Rows that share a doc_id are repeated alike. See `mixture` for the choice.
    """
    picks = mixture(docs, weights, max_repeats, seed).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return (
        docs.join(picks.withColumnRenamed("doc_id", "_picked"), F.col("doc_id").eqNullSafe(F.col("_picked")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.when(F.col("_copies") > 0, F.col("_copies")))))
        .select(*[docs[c] for c in docs.columns])
    )


def mixture(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often a mix takes each document, so that sources meet their share of all words.

    `docs` needs doc_id, text and source; `weights` has one row per source (null is a
    source too) with a positive weight. The mix is as large as the corpus. A source's
    target is its share by weight, at most `max_repeats` times its own words; what is
    above goes to the others by weight. Whole copies of a source come first; the rest
    of its target is filled from a count of documents per exact length, and documents
    of one length are picked in an order given by `seed`.

    Returns doc_id, size (words; null and blank texts 0), source, source_size, target,
    copies. Sources without a weight are an error only in that they get no rows.
    """
    sized = materialized(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    )
    lengths = materialized(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    targets = materialized(_targets(lengths, weights, max_repeats))
    filled = (
        lengths.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(_fill(seed), "source string, size long, source_size long, target double, whole int, extra long")
    )
    slice_of = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_SLICES))
    ranked = sized.withColumn("slice", slice_of)
    before = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        ranked.groupBy("source", "size", "slice")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .select(F.col("source").alias("of"), F.col("size").alias("long"), F.col("slice").alias("part"), "before")
        .join(
            filled.withColumnRenamed("source", "by").withColumnRenamed("size", "words"),
            F.col("of").eqNullSafe(F.col("by")) & (F.col("long") == F.col("words")),
        )
        .drop("by", "words")
    )
    order = Window.partitionBy("source", "size", "slice").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .join(
            quotas,
            F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long")) & (F.col("slice") == F.col("part")),
        )
        .select(
            "doc_id",
            "size",
            "source",
            "source_size",
            "target",
            (F.col("whole") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("int")).alias("copies"),
        )
    )


def _targets(lengths: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    """(source, source_size, target): each source gets level * weight words, or its most if that is less."""
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    w = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    sources = materialized(sizes.join(w, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    most = F.col("source_size") * F.lit(float(max_repeats))
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level = -1.0
    while True:
        full = most <= F.lit(max(level, 0.0)) * F.col("weight")
        used, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (higher := (budget - (used or 0.0)) / open_weight) <= level:
            break
        level = higher
    return sources.select("source", "source_size", F.least(most, F.lit(max(level, 0.0)) * F.col("weight")).alias("target"))


def _fill(seed: int):
    def fill(group: pd.DataFrame) -> pd.DataFrame:
        """One source: a row per length, so its rows are bounded by the longest text."""
        group = group.sort_values("size").reset_index(drop=True)
        total, target = int(group["source_size"][0]), float(group["target"][0])
        whole = int(target // total) if total else 0
        extra = fit(group["size"].tolist(), group["n"].tolist(), round(target - whole * total), seed)
        group["whole"], group["extra"] = whole, extra
        return group[["source", "size", "source_size", "target", "whole", "extra"]]

    return fill


def fit(sizes: list[int], counts: list[int], budget: int, seed: int = 0) -> list[int]:
    """How many documents of each size to take so that their sizes add up to `budget`, or as near as found.

    Every length first gives its share, rounded down, which keeps the mix like its
    source. Single documents then bring what is left below twice the longest text, and a bounded
    knapsack over the remaining documents fits that exactly where some choice does.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    if budget <= 0 or not total:
        return [0] * len(sizes)
    taken = [c * min(budget, total) // total if s else 0 for s, c in zip(sizes, counts)]
    left = budget - sum(s * t for s, t in zip(sizes, taken))
    order = [i for i, s in enumerate(sizes) if s]
    random.Random(seed).shuffle(order)
    for i in order:
        if taken[i] < counts[i] and left - sizes[i] >= max(sizes):
            taken[i] += 1
            left -= sizes[i]
    for i, n in _knapsack([(i, sizes[i], counts[i] - taken[i]) for i in order], left):
        taken[i] += n
    return taken


def _knapsack(items: list[tuple[int, int, int]], budget: int) -> list[tuple[int, int]]:
    """(item, number) whose sizes add up to the reachable sum nearest to `budget`.

    Bit s of `reached` says that sum s can be made. An item's number is split into
    1, 2, 4, ... so that few steps cover every number up to it.
    """
    limit = (1 << (2 * budget + 1)) - 1
    reached, steps = 1, []
    for item, size, n in items:
        n, part = min(n, 2 * budget // size), 1
        while n > 0 and not reached >> budget & 1:
            part = min(part, n)
            steps.append((item, size, part, reached))
            reached |= reached << size * part & limit
            n -= part
            part *= 2
    low = (reached & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reached >> budget
    high = budget + ((above & -above).bit_length() - 1) if above else None
    at = low if high is None or budget - low <= high - budget else high
    chosen = []
    for item, size, part, earlier in reversed(steps):
        if not earlier >> at & 1:
            chosen.append((item, part))
            at -= size * part
    return chosen
