"""Jobs over a data directory.

Each job takes a SparkSession and a directory holding the input tables as
`<name>.parquet` (scraped_articles, article_writes and the five resources) and
returns a DataFrame. Jobs are thin: they load tables and call the operators and
plans, which take DataFrames and are the reusable part of the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators import copied_text as ct
from newsprism.operators import corpus
from newsprism.operators import departments as dep
from newsprism.operators import joins
from newsprism.operators import lemmatizer as lem
from newsprism.operators import link_rank as lr
from newsprism.operators import near_duplicates as nd
from newsprism.operators import stories as sto
from newsprism.operators import suggestions as sug
from newsprism.operators import summary as summ
from newsprism.operators import tagger as tag
from newsprism.operators import text as tx
from newsprism.operators import topics as top
from newsprism.plans import enrich as en
from newsprism.plans import history as hist
from newsprism.plans import incremental as inc
from newsprism.plans import reports as rp
from newsprism.sources import articles as arts
from newsprism.sources import resources as rs
from newsprism.sources import store as st
from newsprism.sources.resources import Resources
from newsprism.sources.shared import materialized


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, name))


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return arts.read_articles(spark, _path(data_dir, "scraped_articles"))


def load_enrichment(spark: SparkSession, data_dir: str) -> en.Enrichment:
    return en.Enrichment(load_articles(spark, data_dir), Resources.load(spark, data_dir))


# --- sources ------------------------------------------------------------------
def article_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_articles(spark, data_dir)


def conform_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return arts.conform_articles(_table(spark, data_dir, "scraped_articles"))


def lexicon_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.lexicon_ingest(_table(spark, data_dir, "lexicon_lines"))


def lexicon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.lexicon_conflicts(_table(spark, data_dir, "lexicon_lines"))


def taxonomy_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.taxonomy_ingest(_table(spark, data_dir, "taxonomy_json"))


def taxonomy_shared_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.taxonomy_shared_terms(rs.taxonomy_ingest(_table(spark, data_dir, "taxonomy_json")))


def lemma_dictionary_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.lemma_dictionary_reduce(_table(spark, data_dir, "lemma_forms"))


# --- filters and text stages ---------------------------------------------------
def min_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.eligible(load_articles(spark, data_dir)).select(
        "_id", "news_site", "text", F.char_length("text").alias("n_chars")
    )


def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).sentences


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).tokens


def normalized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).normalized


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).cleaned


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).lemmas


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).keywords


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).entity_rows


def pretrained_lemmatization(spark: SparkSession, data_dir: str) -> DataFrame:
    """As `lemmatize`, with lemmas from a pretrained model of word endings instead of a dictionary."""
    tokens = load_enrichment(spark, data_dir).cleaned
    lemmas = lem.learned_lemmas(tokens.select(F.col("token").alias("form")), _table(spark, data_dir, "lemmatizer_weights"))
    return tx.lemmatize(tokens, joins.bounded_broadcast(materialized(lemmas)))


def pretrained_entity_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """As `extract_entities`, with mentions found by a pretrained tagger instead of a list of names."""
    return tag.tag_entities(load_enrichment(spark, data_dir).sentences, _table(spark, data_dir, "tagger_weights"))


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes of all eligible articles and each article's share in them."""
    return top.article_topics(load_enrichment(spark, data_dir).lemma_arrays)


def news_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible articles grouped by the event they report."""
    e = load_enrichment(spark, data_dir)
    lemmas = e.lemma_features.select("_id", F.col("lemmatizer").alias("lemmas"))
    return sto.news_stories(e.eligible.select("_id", rp.utc_day("crawl_time").alias("day")).join(lemmas, "_id", "left"))


def summary_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).summary_sentences


def summary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.summary_tokens(load_enrichment(spark, data_dir).summary_sentences)


def sentence_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).sentence_hits.select("_id", "sent_id", "hits")


def top_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).top_sentences


def summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).summaries


def sentiment_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).sentiment_sums


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).scores


def read_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).read_times


def departments_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    e = load_enrichment(spark, data_dir)
    return dep.departments_by_author(e.eligible.select("_id", "keywords"), e.resources.taxonomy)


def departments_by_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).departments_by_extracted


def classify_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).departments


def suggest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest department of each eligible article that has none, learnt from those that have one."""
    return sug.suggest_departments(load_enrichment(spark, data_dir).labelled_lemmas)


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).preprocessed


def enrich_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_enrichment(spark, data_dir).enriched


def output_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.output_projection(load_enrichment(spark, data_dir).enriched)


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.attach_features(load_enrichment(spark, data_dir).enriched)


# --- reports over enriched articles --------------------------------------------
def _report(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return getattr(rp, name)(load_enrichment(spark, data_dir))

    job.__name__ = name
    job.__doc__ = getattr(rp, name).__doc__
    return job


site_sentiment_reading = _report("site_sentiment_reading")
sentiment_by_department = _report("sentiment_by_department")
department_daily_counts = _report("department_daily_counts")
top_keywords_per_department = _report("top_keywords_per_department")
keyword_trends_weekly = _report("keyword_trends_weekly")
top_entities_per_site = _report("top_entities_per_site")
entity_sentiment = _report("entity_sentiment")
entity_weekly_counts = _report("entity_weekly_counts")
author_article_counts = _report("author_article_counts")
most_negative_articles = _report("most_negative_articles")
article_text_profile = _report("article_text_profile")
site_department_share = _report("site_department_share")
unmatched_author_keywords = _report("unmatched_author_keywords")
department_source_agreement = _report("department_source_agreement")
keyword_agreement = _report("keyword_agreement")
lemma_document_frequency = _report("lemma_document_frequency")
lexicon_coverage = _report("lexicon_coverage")
summary_coverage = _report("summary_coverage")
department_cooccurrence = _report("department_cooccurrence")
keyword_cooccurrence = _report("keyword_cooccurrence")
approx_distinct_lemmas_by_site = _report("approx_distinct_lemmas_by_site")
approx_read_time_quantiles = _report("approx_read_time_quantiles")
author_department_profile = _report("author_department_profile")
site_keyword_novelty = _report("site_keyword_novelty")
entity_cooccurrence = _report("entity_cooccurrence")


# --- the raw crawl ---------------------------------------------------------------
def article_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.quarantine(load_articles(spark, data_dir))


def distinct_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.distinct_inputs(load_articles(spark, data_dir))


def duplicate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.duplicate_urls(load_articles(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.url_clusters(load_articles(spark, data_dir))


def edited_recrawls(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.edited_recrawls(load_articles(spark, data_dir))


def recrawl_enrichment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.recrawl_enrichment_changes(load_articles(spark, data_dir), Resources.load(spark, data_dir))


def internal_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.internal_link_counts(load_articles(spark, data_dir))


def copied_text_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each article other sites had before, and which site it mostly comes from."""
    return ct.copied_text_origins(load_articles(spark, data_dir))


def article_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.article_link_rank(load_articles(spark, data_dir))


def crawl_lag_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.crawl_lag_by_site(load_articles(spark, data_dir))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.near_duplicate_pairs(tx.eligible(load_articles(spark, data_dir)))


# --- the store, read only ----------------------------------------------------------
def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.read_log(spark, _path(data_dir, "article_writes"))


def processed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.processed_ids(_log(spark, data_dir))


def store_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.current_view(_log(spark, data_dir))


def store_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.store_as_of(load_articles(spark, data_dir), _log(spark, data_dir))


def store_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.store_orphans(_log(spark, data_dir), load_articles(spark, data_dir))


def pending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = st.processed_ids(_log(spark, data_dir))
    return inc.pending_articles(load_articles(spark, data_dir), ids).select(
        "_id", "long_url", "news_site", "crawl_time"
    )


def backlog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.backlog_count(load_articles(spark, data_dir), st.processed_ids(_log(spark, data_dir)))


def backlog_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.backlog_by_site(load_articles(spark, data_dir), st.processed_ids(_log(spark, data_dir)))


def bounded_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return inc.bounded_batch(load_articles(spark, data_dir), st.processed_ids(log), log.isEmpty())
