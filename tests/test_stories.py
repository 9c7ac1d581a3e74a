"""Stories and copied text on small made-up articles."""

from __future__ import annotations

import datetime as dt
import random

from builders import BASE_TIME, article, articles_df

from newsprism import jobs
from newsprism.operators.copied_text import copied_text_origins

DAY = dt.date(2024, 3, 1)


def test_equal_texts_of_a_crawl_share_a_story(spark, data_root):
    data = str(data_root / "sf0.01")
    found = {r._id: r for r in jobs.news_stories(spark, data).collect()}
    with_lemmas = {r._id for r in jobs.lemmatize(spark, data).select("_id").distinct().collect()}
    by_text: dict[str, list] = {}
    for r in jobs.load_articles(spark, data).where("length(text) > 15").collect():
        assert r._id in found
        if r._id in with_lemmas and r.crawl_time:
            by_text.setdefault(r.text, []).append((r.crawl_time, r._id))
    for crawls in by_text.values():
        crawls.sort()
        for (before, a), (after, b) in zip(crawls, crawls[1:]):
            assert after - before > dt.timedelta(days=1) or found[a].story_id == found[b].story_id
    sizes: dict[str, int] = {}
    for r in found.values():
        sizes[r.story_id] = sizes.get(r.story_id, 0) + 1
    assert all(r.n_articles == sizes[r.story_id] and r.story_id <= r._id for r in found.values())


def test_copied_passages_are_traced_to_the_first_site(spark):
    one, two, three = (f"This {w} sentence has more than ten words so that it counts." for w in ("first", "second", "third"))

    def report(_id, site, hours, *sentences):
        when = None if hours is None else BASE_TIME + dt.timedelta(hours=hours)
        return article(_id, " ".join(sentences), news_site=site, crawl_time=when)

    rows = [
        report("a", "north", 0, one, two), report("b", "south", 0, two, "Too short to count."), report("c", "west", 1, one, one, three, two),
        report("d", "north", 2, one, three), report("e", "east", 3, "Only a short sentence here."), report("f", None, 0, one), report("g", "east", None, one),
    ]
    got = {tuple(r) for r in copied_text_origins(articles_df(spark, rows)).collect()}
    assert got == {("a", "north", 2, 0, None), ("b", "south", 1, 1, "north"), ("c", "west", 3, 2, "north"), ("d", "north", 2, 1, "west"), ("e", "east", 0, 0, None)}
