"""Small hand-built inputs for the tests. All texts and names are made up."""

from __future__ import annotations

import datetime as dt
import json

from newsprism.schema import RAW_FIELDS, RAW_SCHEMA
from newsprism.sources.resources import Resources

BASE_TIME = dt.datetime(2024, 3, 1, 8, 0, tzinfo=dt.timezone.utc)


def article(_id: str, text: str | None, **fields) -> dict:
    """A raw article row; unspecified columns are null."""
    row = {name: None for name, _ in RAW_FIELDS}
    row.update(_id=_id, text=text, news_site="site", long_url=f"https://site.example/{_id}", crawl_time=BASE_TIME)
    row.update(fields)
    return row


def articles_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[n] for n, _ in RAW_FIELDS) for r in rows], RAW_SCHEMA)


def make_resources(
    spark,
    lexicon_lines: list[str] = (),
    taxonomy: dict | None = None,
    stop_words: list[str] = (),
    lemmas: list[tuple[str, str]] = (),
    gazetteer: list[tuple[str, str]] = (),
) -> Resources:
    return Resources.from_tables(
        spark.createDataFrame([(i + 1, line) for i, line in enumerate(lexicon_lines)], "line_no bigint, line string"),
        spark.createDataFrame([("taxonomy.json", json.dumps(taxonomy or {}))], "source string, body string"),
        spark.createDataFrame([(w,) for w in stop_words], "word string"),
        spark.createDataFrame(list(lemmas), "form string, lemma string"),
        spark.createDataFrame(list(gazetteer), "phrase string, label string"),
    )
