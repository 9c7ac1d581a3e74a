"""Column layouts of the raw articles, the enriched articles and the store log."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_ARR = T.ArrayType(T.StringType(), containsNull=True)

# The crawler's article document, in the order the crawler writes it.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("_id", _S),
    ("authors", _ARR),
    ("crawl_time", _TS),
    ("description", _S),
    ("image_links", _ARR),
    ("intro", _S),
    ("keywords", _ARR),
    ("links", _ARR),
    ("long_url", _S),
    ("news_site", _S),
    ("published_time", _TS),
    ("short_url", _S),
    ("text", _S),
    ("title", _S),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# Columns the enrichment derives, with their types.
DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    ("entities", _ARR),
    ("lemmatizer", _ARR),
    ("sentiments", T.DoubleType()),
    ("keywords_extracted", _ARR),
    ("read_time", T.DoubleType()),
    ("departments", _ARR),
    ("textsum", _S),
]

# Enriched article: raw columns and derived columns in the documented order.
ENRICHED_COLUMNS = [
    "_id", "text", "entities", "lemmatizer", "sentiments", "keywords_extracted",
    "authors", "crawl_time", "long_url", "short_url", "news_site", "title",
    "description", "intro", "keywords", "published_time", "image_links", "links",
    "read_time", "departments", "textsum",
]

# Names older store consumers read: three derived columns were spelled differently.
LEGACY_NAMES = {"sentiments": "sentimens", "departments": "department", "textsum": "textSum"}

# Fields the enriched-article store keeps per write, besides _id and the write metadata.
STORE_FIELDS: list[tuple[str, T.DataType]] = [
    ("long_url", _S),
    ("news_site", _S),
    ("title", _S),
    ("intro", _S),
    ("description", _S),
    ("entities", _ARR),
    ("sentiments", T.DoubleType()),
    ("keywords_extracted", _ARR),
    ("read_time", T.DoubleType()),
    ("departments", _ARR),
    ("textsum", _S),
]
STORE_FIELD_NAMES = [n for n, _ in STORE_FIELDS]

# One row of the store's append log.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("_id", _S, True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("written_at", _TS, True),
    ]
    + [T.StructField(n, t, True) for n, t in STORE_FIELDS]
)
