"""Which articles the others lead to: PageRank over the links between crawled URLs.

A reader follows a link of the page at hand with probability DAMPING, each link alike, and
otherwise, or where a page has none, goes on at any page. Pages without links thus add the
same to every page, so ranks are in proportion to x = 1 + DAMPING * (sum of x / links over the pages
that link here), and x is found without them: each page sends 1 along its links, then what
it received, until what is still on its way is too little to matter. In news, where links
mostly lead to older articles, that soon affects few pages, and only those are worked on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.sources.shared import materialized

DAMPING = 0.85
MAX_RELATIVE_ERROR = 1e-5
_KEPT_STEPS = 10


def page_links(articles: DataFrame) -> DataFrame:
    """(source, target): every crawled URL that another crawled URL links to, once, from `long_url` and `links` of all crawls."""
    pages = articles.select(F.col("long_url").alias("target")).where("target is not null").distinct()
    links = articles.where("long_url is not null").select(F.col("long_url").alias("source"), F.explode("links").alias("target"))
    return links.where("source != target").distinct().join(pages, "target", "left_semi").select("source", "target")


def article_link_rank(articles: DataFrame) -> DataFrame:
    """(long_url, link_rank) for every distinct non-null `long_url`; ranks are positive and sum to 1.

    Each lies within a relative MAX_RELATIVE_ERROR of the exact solution. Null links, links to
    the page itself and to URLs that were not crawled are ignored.
    """
    pages = materialized(
        articles.select("long_url").where("long_url is not null").distinct().withColumn("page", F.monotonically_increasing_id())
    )
    links = page_links(articles)
    for end in ("source", "target"):
        links = links.join(pages.select(F.col("long_url").alias(end), F.col("page").alias(f"{end}_page")), end)
    links = links.select("source_page", "target_page")
    share = links.groupBy("source_page").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    links = materialized(links.join(share, "source_page"))
    sent = pages.select("page", F.lit(1.0).alias("received"))
    steps, on_its_way = [sent], 1.0
    while on_its_way > MAX_RELATIVE_ERROR:
        sent = materialized(
            links.join(sent.withColumnRenamed("page", "source_page"), "source_page")
            .groupBy(F.col("target_page").alias("page"))
            .agg(F.sum(F.col("share") * F.col("received")).alias("received"))
        )
        steps.append(sent)
        # No page can receive more than all that is sent from now on, and each has at least 1.
        on_its_way = (sent.agg(F.sum("received")).first()[0] or 0.0) * DAMPING / (1 - DAMPING)
        if len(steps) > _KEPT_STEPS:
            steps = [materialized(_total(steps))]
    total = _total(steps)
    whole = total.agg(F.sum("received")).first()[0]
    return pages.join(total, "page").select("long_url", (F.col("received") / F.lit(whole)).alias("link_rank"))


def _total(steps: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, steps).groupBy("page").agg(F.sum("received").alias("received"))
