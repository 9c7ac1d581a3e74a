"""Editorial and corpus reports built on the enrichment stages.

Every report reads only the stages it needs from an `Enrichment`, so Catalyst
prunes everything else. Grouping by site, department, week or term relies on
Spark's partial (map-side) aggregation, so a site or term that holds a large
share of the rows is pre-aggregated in every task before the shuffle. Top-k
reports rank with `row_number() <= k`, which Spark runs as a window group limit
on both sides of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions import text as tx
from newsprism.operators import departments as dep
from newsprism.operators import sentiment as sen
from newsprism.operators.lemma_lists import lemma_lists
from newsprism.plans.enrich import Enrichment

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_week_start(ts: Column | str) -> Column:
    """Monday (UTC date) of the ISO week holding the timestamp."""
    day = utc_day(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """First `k` rows per group by `order`, with a 1-based int `rank` column."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def _features(e: Enrichment) -> DataFrame:
    """(_id, news_site, sentiments, read_time) per eligible article."""
    return e.eligible.select("_id", "news_site").join(e.lemma_features, "_id", "left").select(
        "_id",
        "news_site",
        sen.sentiment_score(F.coalesce(F.col("s"), F.lit(0))).alias("sentiments"),
        sen.read_time(F.col("n_tokens")).alias("read_time"),
    )


def _article_departments(e: Enrichment) -> DataFrame:
    """(_id, department) for each department of an article's classification."""
    return e.departments.select("_id", F.explode("departments").alias("department"))


def site_sentiment_reading(e: Enrichment) -> DataFrame:
    return _features(e).groupBy("news_site").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("sentiments").alias("avg_sentiment"),
        F.avg("read_time").alias("avg_read_time"),
    )


def sentiment_by_department(e: Enrichment) -> DataFrame:
    return _article_departments(e).join(_features(e), "_id").groupBy("department").agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg("sentiments").alias("avg_sentiment")
    )


def department_daily_counts(e: Enrichment) -> DataFrame:
    days = e.eligible.select("_id", utc_day("published_time").alias("day"))
    return _article_departments(e).join(days, "_id").groupBy("department", "day").agg(
        F.count(F.lit(1)).alias("n_articles")
    )


def site_department_share(e: Enrichment) -> DataFrame:
    sites = e.eligible.select("_id", "news_site")
    totals = sites.groupBy("news_site").agg(F.count(F.lit(1)).alias("site_articles"))
    counts = _article_departments(e).join(sites, "_id").groupBy("news_site", "department").agg(
        F.count(F.lit(1)).alias("n_articles")
    )
    return counts.join(totals, counts["news_site"].eqNullSafe(totals["news_site"])).select(
        counts["news_site"],
        "department",
        "n_articles",
        (F.col("n_articles") / F.col("site_articles")).alias("share"),
    )


def department_cooccurrence(e: Enrichment) -> DataFrame:
    """Unordered pairs of distinct departments assigned to the same article."""
    pairs = e.departments.select(
        F.explode(
            F.flatten(
                F.transform(
                    "departments",
                    lambda a, i: F.transform(
                        F.slice("departments", i + 2, F.size("departments")),
                        lambda b: F.struct(a.alias("department_a"), b.alias("department_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.department_a", "p.department_b").agg(F.count(F.lit(1)).alias("n_articles"))


def keyword_cooccurrence(e: Enrichment) -> DataFrame:
    """Unordered pairs of distinct extracted keywords of the same article."""
    sorted_terms = e.keyword_arrays.select(F.array_sort(F.array_distinct("keywords_extracted")).alias("k"))
    pairs = sorted_terms.select(
        F.explode(
            F.flatten(
                F.transform(
                    "k",
                    lambda a, i: F.transform(
                        F.slice("k", i + 2, F.size("k")), lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.term_a", "p.term_b").agg(F.count(F.lit(1)).alias("n_articles"))


def top_keywords_per_department(e: Enrichment, k: int = 10) -> DataFrame:
    if e.in_rows:
        tagged = e.rows("departments", "keywords_extracted").select(F.explode("departments").alias("department"), "keywords_extracted")
        pairs = tagged.select("department", F.explode("keywords_extracted").alias("term"))
    else:
        pairs = _article_departments(e).join(e.keyword_terms.distinct(), "_id")
    counts = pairs.groupBy("department", "term").agg(F.count(F.lit(1)).alias("n_articles"))
    return top_k(counts, ["department"], [F.desc("n_articles"), F.col("term")], k).select(
        "department", "rank", "term", "n_articles"
    )


def keyword_trends_weekly(e: Enrichment, k: int = 10) -> DataFrame:
    weeks = e.eligible.where(F.col("crawl_time").isNotNull()).select("_id", iso_week_start("crawl_time").alias("week"))
    counts = e.keyword_terms.distinct().join(weeks, "_id").groupBy("week", "term").agg(
        F.count(F.lit(1)).alias("n_articles")
    )
    return top_k(counts, ["week"], [F.desc("n_articles"), F.col("term")], k).select(
        "week", "rank", "term", "n_articles"
    )


def site_keyword_novelty(e: Enrichment, weeks: int = 4) -> DataFrame:
    """Keywords that a site uses in a week and used in none of the calendar `weeks` before, with the week's articles that have them."""
    week = iso_week_start("crawl_time").alias("week")
    if e.in_rows:
        dated = e.rows("news_site", "crawl_time", "keywords_extracted").where(F.col("crawl_time").isNotNull())
        uses = dated.select("news_site", week, F.explode("keywords_extracted").alias("term"))
    else:
        dated = e.eligible.where(F.col("crawl_time").isNotNull()).select("_id", "news_site", week)
        uses = e.keyword_terms.distinct().join(dated, "_id")
    used = uses.groupBy("news_site", "week", "term").agg(F.count("*").alias("n_articles"))
    last_use = F.lag("week").over(Window.partitionBy("news_site", "term").orderBy("week"))
    return used.withColumn("last_use", last_use).where(
        F.col("last_use").isNull() | (F.datediff("week", "last_use") > 7 * weeks)
    ).drop("last_use")


def entity_cooccurrence(e: Enrichment) -> DataFrame:
    """Pairs of listed names found in the same article, with the number of such articles of each crawl week."""
    dated = e.eligible.where(F.col("crawl_time").isNotNull()).select("_id", iso_week_start("crawl_time").alias("week"))
    names = e.entity_rows.groupBy("_id").agg(F.array_sort(F.collect_set("entity")).alias("names")).join(dated, "_id")
    first = names.select("week", "names", F.posexplode("names").alias("i", "entity_a"))
    pairs = first.select("week", "entity_a", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("entity_b"))
    return pairs.groupBy("week", "entity_a", "entity_b").agg(F.count("*").alias("n_articles"))


def _article_entities(e: Enrichment) -> DataFrame:
    return e.entity_rows.select("_id", "entity").distinct()


def top_entities_per_site(e: Enrichment, k: int = 10) -> DataFrame:
    counts = _article_entities(e).join(e.eligible.select("_id", "news_site"), "_id").groupBy(
        "news_site", "entity"
    ).agg(F.count(F.lit(1)).alias("n_articles"))
    return top_k(counts, ["news_site"], [F.desc("n_articles"), F.col("entity")], k).select(
        "news_site", "rank", "entity", "n_articles"
    )


def entity_sentiment(e: Enrichment) -> DataFrame:
    mentions = e.entity_rows.select("_id", "entity", "label").distinct()
    return mentions.join(_features(e), "_id").groupBy("entity", "label").agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg("sentiments").alias("avg_sentiment")
    )


def entity_weekly_counts(e: Enrichment) -> DataFrame:
    weeks = e.eligible.where(F.col("crawl_time").isNotNull()).select("_id", iso_week_start("crawl_time").alias("week"))
    return _article_entities(e).join(weeks, "_id").groupBy("entity", "week").agg(
        F.count(F.lit(1)).alias("n_articles")
    )


def author_article_counts(e: Enrichment) -> DataFrame:
    authors = e.eligible.select(
        "_id", F.explode(F.array_distinct(F.filter("authors", lambda a: a.isNotNull()))).alias("author")
    )
    return authors.join(_features(e), "_id").groupBy("author").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("sentiments").alias("avg_sentiment"),
        F.avg("read_time").alias("avg_read_time"),
    )


def most_negative_articles(e: Enrichment, k: int = 5) -> DataFrame:
    rows = _features(e).join(e.eligible.select("_id", "title"), "_id")
    return top_k(rows, ["news_site"], [F.col("sentiments"), F.col("_id")], k).select(
        "news_site", "rank", "_id", "sentiments", "title"
    )


def article_text_profile(e: Enrichment) -> DataFrame:
    """Per-article stage sizes, counted in the article's row. Shared ids and very large dictionaries need a join."""
    texts = e.texts.select(
        "_id", "text", F.char_length("text").alias("n_chars"), tx.summary_pieces(F.col("text")).alias("pieces")
    ).select("_id", "text", "n_chars", F.size(tx.drop_final_empty(F.col("pieces"))).cast("bigint").alias("n_summary_sentences"))
    if e.repeats_ids or e.resources.dictionaries is None:
        n_sentences = F.size(tx.sentence_pieces(F.col("text"))).cast("bigint")
        found = texts.withColumn("n_sentences", n_sentences).join(e.gathered_lemmas, "_id", "left")
    else:
        found = lemma_lists(texts, e.resources.dictionaries, ["n_sentences", "n_tokens", "n_lemmas"])
    return found.select(
        "_id",
        "n_chars",
        "n_sentences",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_lemmas", F.lit(0)).cast("bigint").alias("n_lemmas"),
        "n_summary_sentences",
    )


def unmatched_author_keywords(e: Enrichment) -> DataFrame:
    listed = e.eligible.select(
        "_id", F.explode(F.array_distinct(F.filter("keywords", lambda k: k.isNotNull()))).alias("keyword")
    )
    terms = e.resources.taxonomy.select(F.col("term").alias("keyword")).distinct()
    return listed.join(terms, "keyword", "left_anti").groupBy("keyword").agg(F.count(F.lit(1)).alias("n_articles"))


def department_source_agreement(e: Enrichment) -> DataFrame:
    if e.in_rows:
        both = e.rows("_id", "by_author", "by_extracted").where("by_author is not null").toDF("_id", "a", "x")
    else:
        with_keywords = e.eligible.where(F.col("keywords").isNotNull()).select("_id", "keywords")
        by_author = dep.departments_by_author(with_keywords, e.resources.taxonomy).withColumnRenamed("departments", "a")
        by_extracted = dep.departments_by_extracted(with_keywords, e.keyword_terms, e.resources.taxonomy)
        both = by_author.join(by_extracted.withColumnRenamed("departments", "x"), "_id")
    return both.select(
        "_id",
        F.size("a").alias("n_author"),
        F.size("x").alias("n_extracted"),
        F.size(F.array_intersect("a", "x")).alias("n_common"),
    )


def keyword_agreement(e: Enrichment) -> DataFrame:
    author = e.eligible.select(
        "_id", F.array_distinct(F.transform(F.filter("keywords", lambda k: k.isNotNull()), F.lower)).alias("a")
    ).where(F.size("a") > 0)
    joined = author.join(e.keyword_arrays, "_id", "left").select(
        "_id", "a", F.coalesce("keywords_extracted", F.array().cast("array<string>")).alias("x")
    )
    return joined.select(
        "_id",
        F.size("a").alias("n_author"),
        F.size("x").alias("n_extracted"),
        F.size(F.filter("x", lambda t: F.array_contains(F.col("a"), t))).alias("n_shared"),
    )


def lemma_document_frequency(e: Enrichment) -> DataFrame:
    per_article = e.lemmas.groupBy("lemma", "_id").agg(F.count(F.lit(1)).alias("n"))
    return per_article.groupBy("lemma").agg(
        F.count(F.lit(1)).alias("n_articles"), F.sum("n").alias("n_occurrences")
    )


def lexicon_coverage(e: Enrichment) -> DataFrame:
    rows = e.eligible.select("_id", "news_site").join(e.lemma_features, "_id", "left")
    return rows.groupBy("news_site").agg(
        F.sum(F.coalesce("n_lemmas", F.lit(0))).cast("bigint").alias("n_lemmas"),
        F.sum(F.coalesce("n_known", F.lit(0))).cast("bigint").alias("n_known"),
    ).withColumn("share", F.when(F.col("n_lemmas") > 0, F.col("n_known") / F.col("n_lemmas")))


def summary_coverage(e: Enrichment) -> DataFrame:
    rows = e.summarized("news_site") if e.in_rows else e.eligible.select("_id", "news_site").join(e.summaries, "_id", "left")
    return rows.groupBy("news_site").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(F.when(F.col("textsum") == "", 1)).alias("n_empty"),
    ).withColumn("share", F.col("n_empty") / F.col("n_articles"))


def approx_distinct_lemmas_by_site(e: Enrichment, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per site; rsd 1% keeps estimates well within 5%."""
    sites = e.eligible.select("_id", "news_site")
    est = e.lemmas.join(sites, "_id").groupBy("news_site").agg(
        F.approx_count_distinct("lemma", rsd).alias("est_distinct_lemmas")
    )
    counts = sites.groupBy("news_site").agg(F.count(F.lit(1)).alias("n_articles"))
    return est.join(counts, est["news_site"].eqNullSafe(counts["news_site"])).select(
        est["news_site"], "n_articles", "est_distinct_lemmas"
    )


def approx_read_time_quantiles(e: Enrichment, accuracy: int = 10_000) -> DataFrame:
    """Greenwald–Khanna sketch per site; rank error about 1/accuracy of n."""
    q = F.percentile_approx("read_time", [0.5, 0.9, 0.99], accuracy)
    return (
        _features(e)
        .groupBy("news_site")
        .agg(F.count(F.lit(1)).alias("n_articles"), q.alias("q"))
        .select("news_site", "n_articles", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def author_department_profile(e: Enrichment) -> DataFrame:
    """Departments each author writes for: articles per (author, department) and the
    share of the author's eligible articles; an article may count in several
    departments, so an author's shares may sum to more than 1."""
    authors = e.eligible.select(
        "_id", F.explode(F.array_distinct(F.filter("authors", lambda a: a.isNotNull()))).alias("author")
    )
    totals = authors.groupBy("author").agg(F.count(F.lit(1)).alias("author_articles"))
    counts = authors.join(_article_departments(e), "_id").groupBy("author", "department").agg(
        F.count(F.lit(1)).alias("n_articles")
    )
    return counts.join(totals, "author").select(
        "author", "department", "n_articles", (F.col("n_articles") / F.col("author_articles")).alias("share")
    )
