from __future__ import annotations

import random

import numpy as np
import pytest
from builders import article, articles_df

from newsprism.jobs import load_articles
from newsprism.operators.link_rank import article_link_rank


def solved(rows) -> dict[str, float]:
    """Ranks by solving the linear equations, pages that link nowhere included."""
    pages = sorted({r["long_url"] for r in rows if r["long_url"] is not None})
    at = {p: i for i, p in enumerate(pages)}
    links = {(at[r["long_url"]], at[u]) for r in rows if r["long_url"] is not None for u in r["links"] or [] if u in at and u != r["long_url"]}
    n = len(pages)
    follow = np.zeros((n, n))
    for v in range(n):
        to = [u for a, u in links if a == v]
        follow[to or slice(None), v] = 1 / (len(to) or n)
    return dict(zip(pages, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))))


def check(found, rows):
    got, want = {r.long_url: r.link_rank for r in found.collect()}, solved(rows)
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[u] == pytest.approx(want[u], rel=1e-4) for u in want)


def test_ranks_solve_the_equations(spark):
    pick = random.Random(2)
    urls = [f"u{i}" for i in range(25)]
    rows = [
        article(str(i), "text", long_url=pick.choice([*urls[:20], None]), links=pick.choice([None, [], [*pick.choices([*urls, "elsewhere", None], k=4)]]))
        for i in range(60)
    ]
    rows += [article("x", None, long_url="u0", links=["u1", "u1"]), article("y", None, long_url="u1", links=["u0", "u1"])]
    check(article_link_rank(articles_df(spark, rows)), rows)


def test_a_page_that_many_link_to_and_no_links_at_all(spark):
    star = [article(str(i), "text", long_url=f"v{i}", links=["v0"]) for i in range(40)]
    check(article_link_rank(articles_df(spark, star)), star)
    alone = [article(str(i), "text", long_url=f"v{i}") for i in range(3)]
    check(article_link_rank(articles_df(spark, alone)), alone)
    assert article_link_rank(articles_df(spark, [])).count() == 0


def test_ranks_of_a_whole_crawl(spark, data_root):
    articles = load_articles(spark, str(data_root / "odd"))
    check(article_link_rank(articles), [r.asDict() for r in articles.select("long_url", "links").collect()])
