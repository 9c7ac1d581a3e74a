"""Language resources: sentiment lexicon, department taxonomy, stop words, lemma
dictionary and entity gazetteer.

Each resource arrives as a table and is parsed with Spark expressions into a
lookup table; the enrichment joins against these tables instead of holding
dictionaries in driver memory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.operators.article_rows import Departments, Phrases
from newsprism.operators.joins import bounded_broadcast
from newsprism.operators.lemma_lists import Dictionaries

WEIGHT_TYPE = T.DecimalType(18, 6)
TAXONOMY_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))


def lexicon_forms(lines: DataFrame) -> DataFrame:
    """Every (line_no, term, weight) a lexicon line defines.

    A line is `Base|TAG<ws>weight[<ws>form,form,...]`. Blank lines are skipped, the
    tag is dropped, and the base form and each non-empty inflected form take the
    line's weight. A weight that is not a number fails the job (ANSI cast).
    """
    fields = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+", -1)
    parsed = (
        lines.where(~F.col("line").rlike(r"^\s*$"))
        .select("line_no", fields.alias("f"))
        .select(
            "line_no",
            F.substring_index(F.col("f")[0], "|", 1).alias("base"),
            F.col("f")[1].cast(WEIGHT_TYPE).alias("weight"),
            F.split(F.coalesce(F.get(F.col("f"), 2), F.lit("")), ",", -1).alias("forms"),
        )
    )
    return (
        parsed.select(
            "line_no",
            "weight",
            F.explode(F.concat(F.array("base"), F.col("forms"))).alias("term"),
        )
        .where(F.col("term") != "")
        .select("line_no", "term", "weight")
    )


def lexicon_ingest(lines: DataFrame) -> DataFrame:
    """One weight per word form; for a form named on several lines the last line wins."""
    forms = lexicon_forms(lines)
    return forms.groupBy("term").agg(
        F.max_by("weight", "line_no").cast(WEIGHT_TYPE).alias("weight")
    )


def lexicon_conflicts(lines: DataFrame) -> DataFrame:
    """Forms defined on several lines with different weights, and the winning weight."""
    forms = lexicon_forms(lines)
    return (
        forms.groupBy("term")
        .agg(
            F.countDistinct("line_no").alias("n_lines"),
            F.countDistinct("weight").alias("n_weights"),
            F.max_by("weight", "line_no").cast(WEIGHT_TYPE).alias("final_weight"),
        )
        .where((F.col("n_lines") >= 2) & (F.col("n_weights") >= 2))
    )


def taxonomy_ingest(taxonomy_json: DataFrame) -> DataFrame:
    """One row per distinct (department, term) over all taxonomy documents.

    A body that is not a JSON object whose values are all lists of strings fails the
    job: malformed JSON, other values, and numbers, objects or nulls in a list.
    """
    checked = taxonomy_json.select(
        F.from_json("body", TAXONOMY_TYPE, {"mode": "FAILFAST"}).alias("m"),
        F.expr("variant_get(parse_json(body), '$', 'map<string,variant>')").alias("raw"),
    )
    typed = F.forall(F.map_values("raw"), lambda v: F.coalesce(F.schema_of_variant(v), F.lit("")).isin("ARRAY<STRING>", "ARRAY<VOID>"))
    whole = F.forall(F.map_values("m"), lambda terms: terms.isNotNull() & ~F.exists(terms, lambda t: t.isNull()))
    return (
        checked.select(
            F.when(F.coalesce(typed & whole, F.lit(False)), F.col("m"))
            .otherwise(F.raise_error(F.lit("taxonomy body is not a JSON object of string lists")))
            .alias("m")
        )
        .select(F.explode("m").alias("department", "terms"))
        .select("department", F.explode("terms").alias("term"))
        .distinct()
    )


def taxonomy_shared_terms(taxonomy: DataFrame) -> DataFrame:
    """Terms that belong to two or more departments."""
    return (
        taxonomy.groupBy("term")
        .agg(F.array_sort(F.collect_set("department")).alias("departments"))
        .withColumn("n_departments", F.size("departments").cast("bigint"))
        .where(F.col("n_departments") >= 2)
    )


def lemma_dictionary_reduce(lemma_forms: DataFrame) -> DataFrame:
    """One lemma per form: the smallest by code point, with the count of distinct lemmas.

    Joining tokens to the raw dictionary would multiply a token by the number of
    its lemmas; the reduced table guarantees one row out per token in.
    """
    return lemma_forms.groupBy("form").agg(
        F.min("lemma").alias("lemma"), F.countDistinct("lemma").alias("n_lemmas")
    )


def stop_word_keys(stop_words: DataFrame) -> DataFrame:
    """Distinct lower-cased stop words."""
    return stop_words.select(F.lower("word").alias("stop_key")).distinct()


def gazetteer_entries(gazetteer: DataFrame) -> DataFrame:
    """Distinct (phrase, label) with the phrase's word count."""
    return (
        gazetteer.select("phrase", "label")
        .distinct()
        .withColumn("n_words", F.size(F.split("phrase", " ", -1)))
    )


def gazetteer_words(entries: DataFrame) -> DataFrame:
    """Every distinct word of any gazetteer phrase: a token outside this set starts no match."""
    return entries.select(F.explode(F.split("phrase", " ", -1)).alias("gword")).distinct()


class Resources:
    """Parsed lookup tables. Each is read, parsed and checked for its size on first use,
    so a job needs only the tables that it works with."""

    def __init__(self, read: Callable[[str], DataFrame]):
        """`read` gives the raw table of a name: lexicon_lines, taxonomy_json, stop_words, lemma_forms, gazetteer."""
        self._read = read

    @classmethod
    def from_tables(
        cls,
        lexicon_lines: DataFrame,
        taxonomy_json: DataFrame,
        stop_words: DataFrame,
        lemma_forms: DataFrame,
        gazetteer: DataFrame,
    ) -> "Resources":
        return cls({
            "lexicon_lines": lexicon_lines,
            "taxonomy_json": taxonomy_json,
            "stop_words": stop_words,
            "lemma_forms": lemma_forms,
            "gazetteer": gazetteer,
        }.__getitem__)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Resources":
        """The resource tables stored as `<directory>/<name>.parquet`."""
        return cls(lambda name: spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet"))

    @cached_property
    def lexicon(self) -> DataFrame:
        """(term, weight)"""
        return bounded_broadcast(lexicon_ingest(self._read("lexicon_lines")))

    @cached_property
    def taxonomy(self) -> DataFrame:
        """(department, term)"""
        return bounded_broadcast(taxonomy_ingest(self._read("taxonomy_json")))

    @cached_property
    def stop_keys(self) -> DataFrame:
        """(stop_key)"""
        return bounded_broadcast(stop_word_keys(self._read("stop_words")))

    @cached_property
    def lemmas(self) -> DataFrame:
        """(form, lemma)"""
        return bounded_broadcast(lemma_dictionary_reduce(self._read("lemma_forms")).select("form", "lemma"))

    @cached_property
    def _entries(self) -> DataFrame:
        return gazetteer_entries(self._read("gazetteer"))

    @cached_property
    def gazetteer(self) -> DataFrame:
        """(phrase, label, n_words)"""
        return bounded_broadcast(self._entries)

    @cached_property
    def gazetteer_vocab(self) -> DataFrame:
        """(gword)"""
        return bounded_broadcast(gazetteer_words(self._entries))

    @cached_property
    def dictionaries(self) -> Dictionaries | None:
        """What the lemmas of an article are found with, for use in tasks; None if too large for that."""
        return Dictionaries.of(self.stop_keys, self.lemmas, self.lexicon, self.gazetteer_vocab)

    @cached_property
    def phrases(self) -> Phrases | None:
        """Names to find in articles, for use in tasks; None if too many for that."""
        return Phrases.of(self._entries)

    @cached_property
    def term_departments(self) -> Departments | None:
        """Departments by term, for use in tasks; None if too many for that."""
        return Departments.of(self.taxonomy)

    @cached_property
    def max_phrase_words(self) -> int:
        return int(self._entries.agg(F.max("n_words")).first()[0] or 0)
