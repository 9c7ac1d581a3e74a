"""The enrichment plan: raw articles in, enriched articles out.

An article keeps one row from text to features, and takes along the raw columns that its
readers need (`Enrichment.rows`). So articles are shuffled once, before their text is cut,
and nothing is joined or stored in between. Ids that are null or stand in several rows, and
very large dictionaries, need the joins: there the row of lemmas and keywords is
materialized, and the features are joined to the articles by _id.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.functions.text import token_count
from newsprism.operators import departments as dep
from newsprism.operators import entities as ent
from newsprism.operators import keywords as kw
from newsprism.operators import sentiment as sen
from newsprism.operators import summary as summ
from newsprism.operators import text as tx
from newsprism.operators.article_rows import DEPARTMENT_FEATURES, FEATURES, article_rows
from newsprism.operators.lemma_lists import lemma_lists
from newsprism.schema import ENRICHED_COLUMNS, LEGACY_NAMES, RAW_COLUMNS
from newsprism.sources.resources import Resources
from newsprism.sources.shared import materialized


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


class Enrichment:
    """Lazily built, shared stages of one enrichment over a set of articles.

    Every attribute is a DataFrame; nothing runs until an action. Attributes build
    on each other, so queries that need several stages share one consistent plan.
    """

    def __init__(self, articles: DataFrame, resources: Resources):
        self.articles = articles
        self.resources = resources

    # --- article level -------------------------------------------------------
    @cached_property
    def eligible(self) -> DataFrame:
        """Eligible articles, all raw columns; every branch reads only the columns it needs."""
        return tx.eligible(self.articles)

    @cached_property
    def texts(self) -> DataFrame:
        """(_id, text) by _id: the text moves before it is cut into tokens, so that they,
        being larger, need not move, and few large input files still give every core work."""
        return self._spread("_id", "text")

    def _spread(self, *columns: str) -> DataFrame:
        partitions = int(self.articles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return self.eligible.select(*columns).repartition(partitions, "_id")

    # --- whole articles --------------------------------------------------------
    @cached_property
    def in_rows(self) -> bool:
        """Whether `rows` can find all features of an article in its own row."""
        r = self.resources
        return not self.repeats_ids and r.dictionaries is not None and r.phrases is not None and r.term_departments is not None

    def rows(self, *wanted: str) -> DataFrame:
        """These columns for every eligible article, raw ones and FEATURES, in one pass. Only if `in_rows`."""
        r = self.resources
        needed = {"_id", "text", *(c for c in wanted if c not in FEATURES)}
        if {"by_author", "departments"} & set(wanted):
            needed.add("keywords")
        departments = r.term_departments if DEPARTMENT_FEATURES & set(wanted) else None
        return article_rows(self._spread(*sorted(needed)), list(wanted), r.dictionaries, r.phrases, departments)

    # --- token level ---------------------------------------------------------
    @cached_property
    def sentences(self) -> DataFrame:
        return tx.sentences(self.texts)

    @cached_property
    def tokens(self) -> DataFrame:
        return tx.tokens(self.sentences)

    @cached_property
    def normalized(self) -> DataFrame:
        return tx.normalized_tokens(self.tokens)

    @cached_property
    def cleaned(self) -> DataFrame:
        return tx.remove_stopwords(self.normalized, self.resources.stop_keys)

    @cached_property
    def marked(self) -> DataFrame:
        """Tokens with their lemma (null for removed tokens)."""
        r = self.resources
        return tx.marked_tokens(self.tokens, r.stop_keys, r.lemmas, r.gazetteer_vocab)

    @cached_property
    def lemmas(self) -> DataFrame:
        """(_id, sent_id, pos, lemma) for the tokens that survive cleaning."""
        return self.marked.where(F.col("lemma").isNotNull()).select("_id", "sent_id", "pos", "lemma")

    @cached_property
    def keywords(self) -> DataFrame:
        return kw.keyword_rows(self.lemma_features.select("_id", "found"))

    @cached_property
    def entity_rows(self) -> DataFrame:
        """Kept gazetteer matches, from the gazetteer-word tokens gathered per article."""
        r = self.resources
        if r.max_phrase_words < 1:
            return ent.extract_entities(self.tokens, r.gazetteer, r.gazetteer_vocab, r.max_phrase_words)
        grams = ent.grams_from_arrays(self.lemma_features.select("_id", "vocab_rows"), r.max_phrase_words)
        return ent.drop_contained(ent.match_grams(grams, r.gazetteer))

    @cached_property
    def summary_sentences(self) -> DataFrame:
        return summ.summary_sentences(self.texts)

    # --- per-article features ------------------------------------------------
    @cached_property
    def keyword_arrays(self) -> DataFrame:
        """(_id, keywords_extracted) in rank order, for articles with a keyword."""
        if self.in_rows:
            return self.rows("_id", "keywords_extracted").where(F.size("keywords_extracted") > 0)
        return self.lemma_features.where(F.size("found") > 0).select("_id", F.col("found.term").alias("keywords_extracted"))

    @cached_property
    def lemma_features(self) -> DataFrame:
        """Per article with a token: n_tokens, n_lemmas, n_known (lemmas the lexicon knows), s (the
        lexicon weight sum), lemmatizer (its lemmas in order), vocab_rows ((sent_id, pos, token)
        structs of tokens that are gazetteer words) and found (its keywords with their scores).
        Materialized once (see `materialized`), without the positions of lemmas."""
        dictionaries = None if self.repeats_ids else self.resources.dictionaries
        lists = lemma_lists(self.texts, dictionaries).where("n_tokens > 0").drop("n_sentences") if dictionaries else self.gathered_lemmas
        return materialized(kw.with_keywords(lists).withColumn("lemmatizer", F.col("lemma_rows.lemma")).drop("lemma_rows"))

    @cached_property
    def repeats_ids(self) -> bool:
        """Rows that share an _id count as one article, so their tokens must be gathered. Joins by _id find no null."""
        return not self.articles.groupBy("_id").count().where("count > 1 or _id is null").isEmpty()

    @cached_property
    def gathered_lemmas(self) -> DataFrame:
        """As `lemma_lists`, from the token rows: for dictionaries of any size and repeated ids."""
        weighted = self.marked.join(self.resources.lexicon, self.marked["lemma"] == self.resources.lexicon["term"], "left")
        packed = F.when(F.col("lemma").isNotNull(), F.struct("sent_id", "pos", "lemma"))
        return weighted.groupBy("_id").agg(
            F.count(F.lit(1)).alias("n_tokens"),
            F.count("lemma").alias("n_lemmas"),
            F.count("weight").alias("n_known"),
            F.sort_array(F.collect_list(packed)).alias("lemma_rows"),
            F.sort_array(F.collect_list(F.when(F.col("in_vocab"), F.struct("sent_id", "pos", "token")))).alias(
                "vocab_rows"
            ),
            F.sum("weight").alias("s"),
        )

    @cached_property
    def sentiment_sums(self) -> DataFrame:
        return self.texts.select("_id").join(self.lemma_features, "_id", "left").select(
            "_id", F.coalesce(F.col("s"), F.lit(0)).cast(sen.SUM_TYPE).alias("sentiment_sum")
        )

    @cached_property
    def scores(self) -> DataFrame:
        """(_id, sentiments)."""
        return self.sentiment_sums.select(
            "_id", sen.sentiment_score(F.col("sentiment_sum")).alias("sentiments")
        )

    @cached_property
    def read_times(self) -> DataFrame:
        """(_id, read_time)."""
        return self.eligible.select("_id", sen.read_time(token_count("text")).alias("read_time"))

    @cached_property
    def entity_arrays(self) -> DataFrame:
        return ent.entity_arrays(self.entity_rows)

    @cached_property
    def departments(self) -> DataFrame:
        """(_id, departments) by the author-first rule."""
        if self.in_rows:
            return self.rows("_id", "departments")
        return dep.classify_departments(
            self.eligible.select("_id", "keywords"), self.keyword_terms, self.resources.taxonomy
        )

    @cached_property
    def departments_by_extracted(self) -> DataFrame:
        """(_id, departments) by extracted keywords alone."""
        if self.in_rows:
            return self.rows("_id", "by_extracted").withColumnRenamed("by_extracted", "departments")
        return dep.departments_by_extracted(self.texts.select("_id"), self.keywords, self.resources.taxonomy)

    @cached_property
    def lemma_arrays(self) -> DataFrame:
        """(_id, lemmas) in order, for every article with a token."""
        if self.in_rows:
            return self.rows("_id", "lemmatizer", "n_tokens").where("n_tokens > 0").select("_id", F.col("lemmatizer").alias("lemmas"))
        return self.lemma_features.select("_id", F.col("lemmatizer").alias("lemmas"))

    @cached_property
    def labelled_lemmas(self) -> DataFrame:
        """(_id, departments, lemmas) of every eligible article; without a token, lemmas are null or empty."""
        if self.in_rows:
            return self.rows("_id", "departments", "lemmatizer").withColumnRenamed("lemmatizer", "lemmas")
        return self.departments.select("_id", "departments").join(self.lemma_arrays, "_id", "left")

    @cached_property
    def keyword_terms(self) -> DataFrame:
        """(_id, term) for each keyword."""
        return self.keyword_arrays.select("_id", F.explode("keywords_extracted").alias("term"))

    @cached_property
    def summaries(self) -> DataFrame:
        """(_id, textsum)."""
        if self.in_rows:
            return self.summarized("_id").select("_id", "textsum")
        return summ.summarize(self.texts, self.keyword_arrays)

    def summarized(self, *columns: str) -> DataFrame:
        """These columns of `rows` and textsum."""
        return summ.with_summary(self.rows(*columns, "text", "keywords_extracted")).select(*columns, "textsum")

    @cached_property
    def sentence_hits(self) -> DataFrame:
        """(_id, sent_id, sentence, hits) of every summary sentence."""
        if self.in_rows:
            return summ.hits_in_articles(self.rows("_id", "text", "keywords_extracted"))
        return summ.sentence_keyword_hits(self.summary_sentences, self.keyword_arrays)

    @cached_property
    def top_sentences(self) -> DataFrame:
        """(_id, rank, sent_id, hits, sentence) of the sentences that make the summary."""
        if self.in_rows:
            return summ.best_sentences(self.rows("_id", "text", "keywords_extracted"))
        return summ.top_sentences(self.sentence_hits)

    # --- assembled outputs -------------------------------------------------------
    @cached_property
    def preprocessed(self) -> DataFrame:
        """(_id, token_count, lemmatizer, keywords_extracted, entities)."""
        if self.in_rows:
            found = self.rows("_id", "n_tokens", "lemmatizer", "keywords_extracted", "entities")
        else:
            found = (
                self.texts.select("_id")
                .join(self.lemma_features, "_id", "left")
                .join(self.keyword_arrays, "_id", "left")
                .join(self.entity_arrays, "_id", "left")
            )
        return found.select(
            "_id",
            F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("token_count"),
            F.coalesce("lemmatizer", empty_strings()).alias("lemmatizer"),
            F.coalesce("keywords_extracted", empty_strings()).alias("keywords_extracted"),
            F.coalesce("entities", empty_strings()).alias("entities"),
        )

    @cached_property
    def enriched(self) -> DataFrame:
        """The 14 raw columns plus the seven derived ones, one row per eligible article."""
        if self.in_rows:
            found = self.rows(*RAW_COLUMNS, "n_tokens", "s", "lemmatizer", "keywords_extracted", "entities", "departments")
        else:
            features = (
                self.departments.join(self.lemma_features, "_id", "left")
                .join(self.keyword_arrays, "_id", "left")
                .join(self.entity_arrays, "_id", "left")
            )
            found = self.eligible.join(features, "_id", "left")
        joined = summ.with_summary(found)
        derived = {
            "sentiments": sen.sentiment_score(F.coalesce(F.col("s"), F.lit(0))),
            "read_time": sen.read_time(F.col("n_tokens")),
            "lemmatizer": F.coalesce("lemmatizer", empty_strings()),
            "keywords_extracted": F.coalesce("keywords_extracted", empty_strings()),
            "entities": F.coalesce("entities", empty_strings()),
            "departments": F.coalesce("departments", empty_strings()),
        }
        cols = [derived[c].alias(c) if c in derived else F.col(c) for c in ENRICHED_COLUMNS]
        return joined.select(*cols)


def enrich_articles(articles: DataFrame, resources: Resources) -> DataFrame:
    """Enrich every eligible article (see `Enrichment.enriched`)."""
    return Enrichment(articles, resources).enriched


def output_projection(enriched: DataFrame) -> DataFrame:
    """Rename to the spellings older store consumers read, keeping the column order."""
    return enriched.select(*[F.col(c).alias(LEGACY_NAMES.get(c, c)) for c in ENRICHED_COLUMNS])


def attach_features(enriched: DataFrame) -> DataFrame:
    """Per-article features keyed by _id (never by URL): one row per article."""
    return enriched.select("_id", "long_url", "sentiments", "read_time", "departments", "textsum")


__all__ = ["Enrichment", "enrich_articles", "output_projection", "attach_features", "RAW_COLUMNS"]
