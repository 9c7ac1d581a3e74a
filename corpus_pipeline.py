"""From raw documents to token files for training, stage by stage.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage is a function of (spark, docs, data_dir). Its result is written as Parquet
and read again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from newsprism.llm.contamination import decontaminated
from newsprism.llm.jobs import GOOD_SCORE, table, tokenized
from newsprism.llm.mixing import cycled_weights, mixed
from newsprism.llm.quality_model import good_only, learn_quality
from newsprism.llm.simhash import one_of_each
from newsprism.sources.shared import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return good_only(docs, learn_quality(docs, table(spark, data_dir, "labels")), GOOD_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return decontaminated(docs, table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until sources meet their weights."""
    return mixed(docs, cycled_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    return tokenized(spark, docs)


STAGES = [
    ("keep_good", keep_good),
    ("drop_near_copies", drop_near_copies),
    ("drop_contaminated", drop_contaminated),
    ("mix", mix),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last one."""
    docs = table(spark, data_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus_pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
