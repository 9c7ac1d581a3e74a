"""Near-duplicate article pairs by MinHash with LSH banding (Broder 1997; Leskovec
et al., Mining of Massive Datasets, ch. 3), verified by exact Jaccard.

Shingles are runs of five consecutive words of the lower-cased text (all words
when there are fewer), hashed to 64 bits. The steps:

1. Each article gets NUM_HASHES min-hashes, computed as plain min() aggregates in
   the task that reads its text, cut into BANDS bands. Only a hash of each band and
   of the whole shingle set is stored, so memory and disk don't grow with the texts.
2. Articles with identical shingle sets are collapsed to one representative,
   so a large group of exact copies never enters the banding step; its pairs
   (similarity 1) are emitted directly.
3. Representatives sharing a band bucket become candidate pairs. With 16 bands of
   4 rows a pair at similarity 0.9 is missed with probability below 1e-7.
4. Candidates are read again and verified with the exact Jaccard index over shingle
   hashes; pairs of at least `threshold` stay, so no reported similarity is approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions import text as tx
from newsprism.operators.joins import bounded_broadcast
from newsprism.sources.shared import materialized

SHINGLE_WORDS = 5
BANDS = 16
ROWS_PER_BAND = 4
NUM_HASHES = BANDS * ROWS_PER_BAND
# Similarity a verified pair must reach to be reported.
DEFAULT_THRESHOLD = 0.8


def shingle_sets(articles: DataFrame, repeats_ids: bool = False) -> DataFrame:
    """(_id, shingles): distinct 64-bit hashes of each article's word 5-grams, ascending.

    With `repeats_ids`, rows that share an _id are gathered into one set.
    """
    words = articles.where(F.rlike("text", F.lit(tx.NON_WS_CLASS))).select(
        "_id", F.regexp_extract_all(F.lower("text"), F.lit(tx.NON_WS_CLASS + "+"), 0).alias("w")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - SHINGLE_WORDS, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice("w", i + 1, SHINGLE_WORDS), " ")))
    found = words.select("_id", hashes.alias("h"))
    if repeats_ids:
        found = found.groupBy("_id").agg(F.flatten(F.collect_list("h")).alias("h"))
    return found.select("_id", F.sort_array(F.array_distinct("h")).alias("shingles"))


def _signatures(sets: DataFrame) -> DataFrame:
    """(_id, n_sh, fp, buckets): size and hash of each shingle set, and a hash of each band of its min-hashes."""
    # No set is empty. For a plain explode Spark would test that first, and cut and hash the words again for it.
    hashes = sets.select("_id", F.explode_outer("shingles").alias("h"))
    sig = hashes.groupBy("_id").agg(
        F.count(F.lit(1)).alias("n_sh"),
        F.bit_xor(F.xxhash64("h", F.lit(NUM_HASHES))).alias("fp"),
        *[F.min(F.xxhash64(F.col("h"), F.lit(i))).alias(f"m{i}") for i in range(NUM_HASHES)],
    )
    bands = [F.xxhash64(F.lit(b), *[F.col(f"m{b * ROWS_PER_BAND + r}") for r in range(ROWS_PER_BAND)]) for b in range(BANDS)]
    return sig.select("_id", "n_sh", "fp", F.array(*bands).alias("buckets"))


def near_duplicate_pairs(articles: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """(id_a, id_b, similarity) with id_a < id_b and exact Jaccard >= threshold."""
    articles = articles.where("_id is not null").select("_id", "text")
    repeats_ids = not articles.groupBy("_id").count().where("count > 1").isEmpty()
    # 1. signatures
    sets = materialized(_signatures(shingle_sets(articles.repartition("_id"), repeats_ids)))
    # 2. collapse identical shingle sets
    groups = sets.groupBy("fp", "n_sh").agg(F.min("_id").alias("rep"))
    members = materialized(
        sets.join(groups, ["fp", "n_sh"]).select("_id", "rep", F.when(F.col("_id") == F.col("rep"), F.col("buckets")).alias("buckets"))
    )
    # 3. banding
    bands = members.select("rep", F.explode("buckets").alias("bucket"))
    left, right = (bands.select(F.col("rep").alias(x), "bucket") for x in "ab")
    cands = materialized(left.join(right, "bucket").where(F.col("a") < F.col("b")).select("a", "b").distinct())
    # 4. exact verification on shingle hashes
    wanted = bounded_broadcast(materialized(cands.select(F.explode(F.array("a", "b")).alias("_id")).distinct()))
    texts = articles.join(wanted, "_id", "left_semi").repartition("_id")
    compared = materialized(shingle_sets(texts, repeats_ids))
    a, b = (compared.select(F.col("_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    rep_pairs = materialized(
        cands.join(a, "a")
        .join(b, "b")
        .select("a", "b", (shared / (F.size("of_a") + F.size("of_b") - shared)).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    # expand representatives to their members; copies of one set pair with similarity 1
    ma = members.select(F.col("rep").alias("a"), F.col("_id").alias("x"))
    mb = members.select(F.col("rep").alias("b"), F.col("_id").alias("y"))
    across = rep_pairs.join(ma, "a").join(mb, "b").select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"
    )
    m1 = members.select("rep", F.col("_id").alias("id_a"))
    m2 = members.select("rep", F.col("_id").alias("id_b"))
    within = m1.join(m2, "rep").where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    return across.unionByName(within)
