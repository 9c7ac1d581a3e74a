"""Multi-label department classification by keyword–taxonomy intersection.

Author keywords match taxonomy terms exactly; extracted keywords (lower case)
match lower-cased terms. Extracted keywords are used only when the author gave
no keyword list at all (null): an empty or unmatched author list means "no
department". Both modes run as one broadcast join on (mode, key), so a
keyword list is exploded once and classified in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.operators.joins import bounded_broadcast

AUTHOR = "author"
EXTRACTED = "extracted"


def taxonomy_keys(taxonomy: DataFrame) -> DataFrame:
    """(mode, key, department): exact terms for author keywords, lower-cased for extracted ones."""
    exact = taxonomy.select(F.lit(AUTHOR).alias("mode"), F.col("term").alias("key"), "department")
    lowered = taxonomy.select(F.lit(EXTRACTED).alias("mode"), F.lower("term").alias("key"), "department")
    return exact.unionByName(lowered).distinct()


def _assign(keys: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """keys: (_id, mode, key) → (_id, departments) for ids with at least one match."""
    tax = bounded_broadcast(taxonomy_keys(taxonomy))
    hits = keys.join(tax, ["mode", "key"], "inner")
    return hits.groupBy("_id").agg(F.array_sort(F.collect_set("department")).alias("departments"))


def _with_default(articles: DataFrame, found: DataFrame) -> DataFrame:
    return articles.select("_id").join(found, "_id", "left").select(
        "_id", F.coalesce("departments", F.array().cast("array<string>")).alias("departments")
    )


def _author_keys(articles: DataFrame) -> DataFrame:
    return articles.where(F.col("keywords").isNotNull()).select(
        "_id", F.lit(AUTHOR).alias("mode"), F.explode("keywords").alias("key")
    ).where(F.col("key").isNotNull())


def _extracted_keys(keyword_rows: DataFrame) -> DataFrame:
    return keyword_rows.select("_id", F.lit(EXTRACTED).alias("mode"), F.col("term").alias("key"))


def departments_by_author(articles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Articles with a non-null keyword list → sorted departments of exactly matching terms."""
    with_keywords = articles.where(F.col("keywords").isNotNull())
    return _with_default(with_keywords, _assign(_author_keys(with_keywords), taxonomy))


def departments_by_extracted(articles: DataFrame, keyword_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every article → sorted departments whose lower-cased terms equal an extracted keyword."""
    return _with_default(articles, _assign(_extracted_keys(keyword_rows), taxonomy))


def classify_departments(articles: DataFrame, keyword_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Author keywords when present (even if empty), extracted keywords when null."""
    fallback = keyword_rows.join(
        articles.where(F.col("keywords").isNull()).select("_id"), "_id", "left_semi"
    )
    keys = _author_keys(articles).unionByName(_extracted_keys(fallback))
    return _with_default(articles, _assign(keys, taxonomy))
