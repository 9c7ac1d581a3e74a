"""Keep one of each group of lines that are equal or nearly so, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.operators.components import connected_components
from newsprism.operators.joins import bounded_broadcast
from newsprism.sources.shared import materialized

MIN_SIMILARITY = 0.8
MAX_BITS = 24
"""SimHashes of lines with every fifth word changed differ in 13 bits on average, hardly ever in more than 24."""
SHORT = 40
"""In lines of fewer characters one word weighs too much for that, so only their edits are compared."""
N_RUNS = 12
"""Runs of words by which a line is looked up."""

_PAIR_OF_BITS = 1 | 1 << 32
"""The counts of bits i and i + 32 share one long, with room for two billion words a line."""

_CLOSED_UP = "[^\\p{L}\\p{M}\\p{N}]+"


def without_fuzzy_repeats(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Every document without lines that stand, equal or nearly so, earlier in the corpus.

    `docs` needs doc_id and text; other columns are ignored. Lines are compared
    lower-cased, with digits as 0 and without punctuation. Two are linked when their
    edit similarity is at least `min_similarity` (1 - edits / longer length). Pairs to
    compare are found by runs of three words that both have, so lines with a typo in
    nearly every word can be missed. Of all lines that links connect, the first by
    doc_id and line number stays. Lines without a letter or digit always stay.

    Returns doc_id, n_lines, n_removed, text (the remaining lines). A null text has no
    lines and stays null. Rows without a doc_id stay as they are; rows that share one
    lose the same line numbers.
    """
    lines = _lines(docs.where("doc_id is not null"))
    marked = materialized(_fingerprints(_normalised(lines)))
    first = marked.groupBy("key", "print").agg(F.min("place").alias("first"))
    different = materialized(first.join(_runs(_normalised(lines)), F.col("first") == F.col("place")).drop("place"))
    kept = connected_components(_links(lines, different, min_similarity))
    groups = different.join(kept, different["first"] == kept["node"], "left").select(
        "key", "print", F.coalesce("component", "first").alias("kept")
    )
    removed = (
        marked.join(groups, ["key", "print"])
        .where("place != kept")
        .groupBy("place.doc_id")
        .agg(F.collect_set("place.line").alias("removed"))
    )
    every = F.split("text", "\n", -1)
    left = F.filter(every, lambda _, i: F.coalesce(~F.array_contains("removed", i), F.lit(True)))
    return docs.select("doc_id", "text").join(removed, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.size(every), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
    )


def _lines(docs: DataFrame) -> DataFrame:
    """(place, line): every line as it stands; place is (doc_id, line number)."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "raw")).select(
        F.struct("doc_id", "line").alias("place"), "raw"
    )


def _normalised(lines: DataFrame) -> DataFrame:
    """(place, words): normalised lines that have a word.

    Punctuation goes before lower-casing, which is much faster on the ASCII text that often remains.
    """
    plain = F.regexp_replace(F.regexp_replace("raw", "[1-9]", "0"), _CLOSED_UP, " ")
    return lines.select("place", F.lower(F.trim(plain)).alias("words")).where("words != ''")


def _fingerprints(lines: DataFrame) -> DataFrame:
    """(place, key, print): a hash of the whole line, and its SimHash over words."""
    hashed = lines.select("place", F.xxhash64("words").alias("key"), F.explode(F.split("words", " ")).alias("word")).select(
        "place.*", "key", F.xxhash64("word").alias("h")
    )
    counts = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_PAIR_OF_BITS))).alias(f"s{i}") for i in range(32)]
    sums = hashed.groupBy("doc_id", "line", "key").agg(F.count("*").alias("n"), *counts)
    print_ = F.lit(0).cast("long")
    for i in range(32):
        for bit, count in ((i, F.col(f"s{i}").bitwiseAND(F.lit((1 << 32) - 1))), (i + 32, F.shiftrightunsigned(f"s{i}", 32))):
            print_ = print_.bitwiseOR(F.shiftleft((2 * count > F.col("n")).cast("long"), bit))
    return sums.select(F.struct("doc_id", "line").alias("place"), "key", print_.alias("print"))


def _runs(lines: DataFrame) -> DataFrame:
    """(place, size, runs): the line's length, and hashes of the runs by which near lines find it.

    A run is three words in a row. Short lines also have runs that leave out a word, and
    very short ones all four characters in a row, since one edit can break every other run.
    Of many runs those with the smallest hashes count, which near lines mostly share.
    """
    words = lines.withColumn("word", F.split("words", " ")).withColumn("n", F.size("word"))

    def run(salt: int, *steps: int):
        hashed = F.transform("word", lambda w, i: F.xxhash64(F.lit(salt), w, *[F.get("word", i + s) for s in steps]))
        return F.slice(hashed, 1, F.greatest(F.col("n") - steps[-1], F.lit(0)))

    starts = F.sequence(F.lit(1), F.greatest(F.length("words") - 3, F.lit(1)))
    letters = F.transform(starts, lambda i: F.xxhash64(F.lit(3), F.substring("words", i, 4)))
    loose = F.concat(run(0, 1, 2), run(1, 1, 3), run(2, 2, 3))
    runs = F.when(F.col("n") > 12, run(0, 1, 2)).when(F.col("n") > 4, loose).otherwise(F.concat(loose, letters))
    return words.select("place", F.length("words").alias("size"), F.slice(F.sort_array(F.array_distinct(runs)), 1, N_RUNS).alias("runs"))


def _links(lines: DataFrame, different: DataFrame, min_similarity: float) -> DataFrame:
    """Links (a, b) between places of different lines that connect all that are near each other.

    Lines that share a run are in one bucket. First every line of a bucket is held
    against its first one. Lines that this leaves in different groups are then held against each
    other, so a bucket full of near copies never gives all its pairs.
    """
    bucket = Window.partitionBy("bucket")
    shared = materialized(
        different.select(F.struct("first", "print", "size").alias("line"), F.explode("runs").alias("bucket"))
        .withColumn("head", F.min("line").over(bucket))
        .withColumn("n", F.count("*").over(bucket))
        .where("n > 1")
        .drop("n")
    )
    to_head = shared.select(F.col("head").alias("a"), F.col("line").alias("b"))
    near = materialized(_verified(lines, to_head, min_similarity))
    groups = connected_components(near)
    grouped = shared.join(groups, F.col("line.first") == F.col("node"), "left").select(
        "bucket", "line", F.coalesce("component", "line.first").alias("group")
    )
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("bucket")
    rest = grouped.join(mixed, "bucket")
    one, other = (rest.select("bucket", F.col("line").alias(a), F.col("group").alias(g)) for a, g in (("a", "ga"), ("b", "gb")))
    across = one.join(other, "bucket").where("ga < gb").select("a", "b")
    return near.union(_verified(lines, across, min_similarity))


def _verified(lines: DataFrame, pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Of pairs of (first, print, size), the places of those near in edits; sizes and bits rule out most others."""
    shorter, longer = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    bits = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    near = materialized(
        pairs.where("a.first != b.first")
        .where((shorter >= longer * F.lit(min_similarity) - F.lit(1e-9)) & ((bits <= MAX_BITS) | (longer < SHORT)))
        .select(F.col("a.first").alias("a"), F.col("b.first").alias("b"))
        .distinct()
    )
    wanted = near.select(F.explode(F.array("a", "b")).alias("place")).distinct()
    texts = materialized(_normalised(lines.join(bounded_broadcast(wanted), "place", "left_semi")))
    a, b = (texts.select(F.col("place").alias(x), F.col("words").alias(f"text_{x}")) for x in "ab")
    longer = F.greatest(F.length("text_a"), F.length("text_b"))
    most = F.floor(longer * F.lit(1 - min_similarity) + F.lit(1e-9)).cast("int")
    return (
        near.join(a, "a")
        .join(b, "b")
        .withColumn("most", most)
        .where("levenshtein(text_a, text_b, most) >= 0")
        .select("a", "b")
    )
