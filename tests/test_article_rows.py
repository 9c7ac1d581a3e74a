"""Features found in one pass over whole articles, against the same from joins."""

from __future__ import annotations

import pytest
from builders import article, articles_df, make_resources
from test_lemma_lists import TEXTS

from newsprism.plans import reports
from newsprism.plans.enrich import Enrichment

# Made-up articles and names, some inside longer ones.
MORE = {"e": "Honnef. Bad Honnef am Rhein? Bad Honnef am Zug. Rhein Bad! Dr. Zug fährt. ", "f": "x" * 20}
KEYWORDS = {"a": ["Bahn", None], "b": [], "c": None, "d": ["Stadt", "Bahn"], "e": None, "f": ["bahn"]}


def enrichment(spark, in_rows: bool) -> Enrichment:
    articles = [article(k, v, keywords=KEYWORDS[k]) for k, v in (TEXTS | MORE).items()]
    e = Enrichment(articles_df(spark, articles), make_resources(
        spark,
        lexicon_lines=["gut|ADJX 0.3716 guter", "schlecht|ADJX -0.7706"],
        taxonomy={"Verkehr": ["Bahn", "Zug"], "Orte": ["Stadt", "Honnef", "Zug"]},
        stop_words=["der", "und", "nach"],
        lemmas=[("fährt", "fahren")],
        gazetteer=[("Bad Honnef", "LOC"), ("Honnef", "LOC"), ("Bad Honnef am Rhein", "LOC"), ("Bad Honnef", "ORG"), ("Rhein Bad", "LOC")],
    ))
    assert e.in_rows
    e.__dict__["in_rows"] = in_rows
    return e


@pytest.fixture(scope="module")
def both(spark):
    return enrichment(spark, True), enrichment(spark, False)


@pytest.mark.parametrize("stage", ["enriched", "preprocessed", "departments_by_extracted", "sentence_hits", "top_sentences"])
def test_rows_equal_joins(both, stage):
    rows, joined = (sorted(map(str, getattr(e, stage).collect())) for e in both)
    assert rows and rows == joined


@pytest.mark.parametrize("report", ["department_source_agreement", "top_keywords_per_department", "site_keyword_novelty", "summary_coverage"])
def test_reports_equal_joins(both, report):
    rows, joined = (sorted(map(str, getattr(reports, report)(e).collect())) for e in both)
    assert rows and rows == joined


def test_articles_are_shuffled_once(both):
    """Joined features would move every text and its lemmas again."""
    for stage in (both[0].enriched, both[0].preprocessed, both[0].summaries, both[0].labelled_lemmas):
        plan = stage._jdf.queryExecution().sparkPlan().toString()
        assert "Join" not in plan and plan.count("Exchange") == 1


def test_text_profile_needs_no_join(spark):
    """Made-up articles without a token or sentence count too; only shared ids need the join."""
    plain, shared = enrichment(spark, True), enrichment(spark, True)
    shared.__dict__["repeats_ids"] = True
    rows, joined = (sorted(map(tuple, reports.article_text_profile(e).collect())) for e in (plain, shared))
    assert rows == joined
    assert [r for r in rows if r[0] in "bd"] == [("b", 23, 2, 10, 0, 1), ("d", 20, 0, 0, 0, 1)]
    plan = reports.article_text_profile(plain)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
