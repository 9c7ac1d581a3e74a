"""Reading crawled articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.schema import RAW_FIELDS, RAW_SCHEMA


class NoArticlesError(ValueError):
    """Raised when the article source holds no rows."""


def read_articles(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read crawled articles with the declared 14-column schema.

    The schema is declared, never inferred, so a source whose files lack a column
    still yields that column (as nulls) and Parquet scans read only the columns a
    plan needs. An empty source is an error: an enrichment run over nothing
    almost always means a wrong path or a crawler outage.
    """
    reader = spark.read.format(fmt).schema(RAW_SCHEMA)
    if options:
        reader = reader.options(**options)
    df = reader.load(path)
    if df.isEmpty():
        raise NoArticlesError(f"no articles found at {path}")
    return df


def conform_articles(df: DataFrame) -> DataFrame:
    """Project any article-shaped frame onto the 14 typed raw columns, by name.

    Columns missing from the input become typed nulls; extra columns are dropped;
    present columns are cast to the declared type (a no-op when they match).
    """
    present = set(df.columns)
    cols = []
    for name, dtype in RAW_FIELDS:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)
