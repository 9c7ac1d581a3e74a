"""Preparation of the documents table for training: one function of (spark, data_dir) per job.

`data_dir` holds documents.parquet (doc_id, text, lang, source), labels.parquet
(doc_id, quality), benchmark.parquet (item_id, text) and pages.parquet (page_id,
url, html). Every job reads its whole table and gives one row per document or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.llm.contamination import contamination
from newsprism.llm.filter_audit import counted_failures, removals
from newsprism.llm.fuzzy_lines import without_fuzzy_repeats
from newsprism.llm.infilling import infilled, restored
from newsprism.llm.language import identified, learn_languages
from newsprism.llm.language_model import learn_language_model, scored as scored_by_language_model, word_counts
from newsprism.llm.mixing import cycled_weights, mixture
from newsprism.llm.page_text import main_texts
from newsprism.llm.quality_model import learn_quality, scored
from newsprism.llm.quality_rules import judged
from newsprism.llm.repeats import without_repeats
from newsprism.llm.simhash import near_copies
from newsprism.llm.tokens import read_token_store, write_token_store
from newsprism.sources.shared import materialized, shared_dir

GOOD_SCORE = 0.3
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
SUBWORD_RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(one_in: int = 5) -> Column:
    """One in so many documents, told by doc_id alone, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % one_in == 0


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judged(table(spark, data_dir, "documents"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats benchmark items; from a twentieth of its words on it is contaminated."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def remove_fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that stand earlier in the corpus, equal or nearly so."""
    return without_fuzzy_repeats(table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learnt without the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    model = learn_quality(docs.where(~held_out()), table(spark, data_dir, "labels").where(~held_out()))
    return scored(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt without the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    found = identified(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    docs = table(spark, data_dir, "documents")
    return mixture(docs, cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    found = near_copies(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = main_texts(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def tokenized(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write `docs` as token ids into a new folder beside the checkpoints, and list them as read from there."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_store(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return read_token_store(spark, path, with_ids=False)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written from the table."""
    return tokenized(spark, table(spark, data_dir, "documents"))


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for filling in the middle, with digests of the result and of the text rebuilt from it."""
    return restored(infilled(table(spark, data_dir, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language, at every step of all 120 orders."""
    return removals(counted_failures(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))


def score_by_language_model(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How likely every document is, by word counts and by a language model, both learnt without a held-out tenth."""
    docs = table(spark, data_dir, "documents")
    known = docs.where(~held_out(10))
    counts = materialized(word_counts(known))
    model = learn_language_model(known, counts, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], SUBWORD_RANKS))
    return scored_by_language_model(docs, model, counts).select(
        "doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
