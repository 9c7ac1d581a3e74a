"""SQL statements, for DuckDB over views named after the input tables, that state
what a job returns. They are kept beside the code they describe and used to
check the Spark jobs on real data."""

from __future__ import annotations

from importlib import resources

from newsprism.operators import feature_sql, text_sql

_FILES = {
    "min_length_filter": "operators/min_length_filter.sql",
    "article_quarantine": "operators/article_quarantine.sql",
    "distinct_inputs": "operators/distinct_inputs.sql",
    "duplicate_urls": "operators/duplicate_urls.sql",
    "edited_recrawls": "operators/edited_recrawls.sql",
    "internal_link_counts": "operators/internal_link_counts.sql",
    "crawl_lag_by_site": "operators/crawl_lag_by_site.sql",
    "pending_articles": "plans/pending_articles.sql",
    "backlog_count": "plans/backlog_count.sql",
    "backlog_by_site": "plans/backlog_by_site.sql",
    "store_orphans": "plans/store_orphans.sql",
    "processed_scan": "sources/processed_ids.sql",
    "store_current_view": "sources/store_current_view.sql",
    "lexicon_ingest": "sources/lexicon_ingest.sql",
    "lexicon_conflicts": "sources/lexicon_conflicts.sql",
    "taxonomy_ingest": "sources/taxonomy_ingest.sql",
    "taxonomy_shared_terms": "sources/taxonomy_shared_terms.sql",
    "lemma_dictionary_reduce": "sources/lemma_dictionary_reduce.sql",
    "conform_articles": "sources/conform_articles.sql",
    "article_scan": "sources/conform_articles.sql",
}

_CONSTANTS = {
    "sentences": text_sql.SENTENCES_SQL,
    "tokens": text_sql.TOKENS_SQL,
    "normalized_tokens": text_sql.NORMALIZED_TOKENS_SQL,
    "remove_stopwords": text_sql.REMOVE_STOPWORDS_SQL,
    "lemmatize": text_sql.LEMMATIZE_SQL,
    "summary_sentences": text_sql.SUMMARY_SENTENCES_SQL,
    "summary_tokens": text_sql.SUMMARY_TOKENS_SQL,
    "read_time": text_sql.READ_TIME_SQL,
    "sentiment_sum": text_sql.SENTIMENT_SUM_SQL,
    "sentiment_score": text_sql.SENTIMENT_SCORE_SQL,
    "article_text_profile": text_sql.ARTICLE_TEXT_PROFILE_SQL,
    "lemma_document_frequency": text_sql.LEMMA_DOCUMENT_FREQUENCY_SQL,
    "lexicon_coverage": text_sql.LEXICON_COVERAGE_SQL,
    "site_sentiment_reading": text_sql.SITE_SENTIMENT_READING_SQL,
    "copied_text_origins": text_sql.COPIED_TEXT_ORIGINS_SQL,
    "extract_keywords": feature_sql.EXTRACT_KEYWORDS_SQL,
    "departments_by_author": feature_sql.DEPARTMENTS_BY_AUTHOR_SQL,
    "departments_by_extracted": feature_sql.DEPARTMENTS_BY_EXTRACTED_SQL,
    "classify_departments": feature_sql.CLASSIFY_DEPARTMENTS_SQL,
    "sentence_keyword_hits": feature_sql.SENTENCE_KEYWORD_HITS_SQL,
    "top_sentences": feature_sql.TOP_SENTENCES_SQL,
    "summarize": feature_sql.SUMMARIZE_SQL,
    "summary_coverage": feature_sql.SUMMARY_COVERAGE_SQL,
    "sentiment_by_department": feature_sql.SENTIMENT_BY_DEPARTMENT_SQL,
    "department_daily_counts": feature_sql.DEPARTMENT_DAILY_COUNTS_SQL,
    "site_department_share": feature_sql.SITE_DEPARTMENT_SHARE_SQL,
    "top_keywords_per_department": feature_sql.TOP_KEYWORDS_PER_DEPARTMENT_SQL,
    "keyword_trends_weekly": feature_sql.KEYWORD_TRENDS_WEEKLY_SQL,
    "unmatched_author_keywords": feature_sql.UNMATCHED_AUTHOR_KEYWORDS_SQL,
    "department_source_agreement": feature_sql.DEPARTMENT_SOURCE_AGREEMENT_SQL,
    "keyword_agreement": feature_sql.KEYWORD_AGREEMENT_SQL,
    "department_cooccurrence": feature_sql.DEPARTMENT_COOCCURRENCE_SQL,
    "keyword_cooccurrence": feature_sql.KEYWORD_COOCCURRENCE_SQL,
    "author_article_counts": feature_sql.AUTHOR_ARTICLE_COUNTS_SQL,
    "most_negative_articles": feature_sql.MOST_NEGATIVE_ARTICLES_SQL,
    "extract_entities": feature_sql.EXTRACT_ENTITIES_SQL,
    "top_entities_per_site": feature_sql.TOP_ENTITIES_PER_SITE_SQL,
    "entity_sentiment": feature_sql.ENTITY_SENTIMENT_SQL,
    "entity_weekly_counts": feature_sql.ENTITY_WEEKLY_COUNTS_SQL,
    "enrich_articles": feature_sql.ENRICH_ARTICLES_SQL,
    "output_projection": feature_sql.OUTPUT_PROJECTION_SQL,
    "attach_features": feature_sql.ATTACH_FEATURES_SQL,
    "preprocess": feature_sql.PREPROCESS_SQL,
    "author_department_profile": feature_sql.AUTHOR_DEPARTMENT_PROFILE_SQL,
}

TABLES = ["scraped_articles", "article_writes", "lexicon_lines", "taxonomy_json", "stop_words", "lemma_forms", "gazetteer"]


def statements() -> dict[str, str]:
    """Query name → SQL text."""
    root = resources.files("newsprism")
    out = {name: root.joinpath(path).read_text(encoding="utf-8") for name, path in _FILES.items()}
    out.update(_CONSTANTS)
    return out
