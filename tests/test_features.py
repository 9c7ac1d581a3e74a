from __future__ import annotations

import math

import pytest
from builders import article, articles_df, make_resources
from pyspark.sql import functions as F

from newsprism.operators import departments as dep
from newsprism.operators import summary as summ
from newsprism.plans.enrich import Enrichment
from newsprism.sources import resources as rs

# Invented lexicon lines in the tab-separated layout; "\r" and blanks as the raw file has them.
LEXICON = ["gut|ADJX\t0.25\tgute,guter", "Krise|NN\t-0.5\tKrisen", "", "   ", "gut|ADV\t0.5\r"]

# The part of the taxonomy the department cases need.
TAXONOMY = {
    "Arbeit": ["Gehalt"],
    "Digital": ["Apple"],
    "Geschichte": ["Geschichte"],
    "Gesellschaft": ["Konsum", "Debatte"],
    "Kultur": ["Film", "Debatte"],
    "Meinung": ["Debatte"],
    "Panorama": ["Spiele"],
    "Politik": ["Verkehr"],
    "Regional": ["Berlin"],
    "Satire": ["Bei Tom"],
    "Sport": ["Sport"],
    "Umwelt": ["Verkehr", "Klimawandel"],
    "Wirtschaft": ["Geld"],
    "Wissen": ["Wissen", "Klimawandel"],
    "Leer": [],
}


def test_lexicon_last_line_wins(spark):
    lines = spark.createDataFrame([(i + 1, l) for i, l in enumerate(LEXICON)], "line_no bigint, line string")
    got = {r.term: float(r.weight) for r in rs.lexicon_ingest(lines).collect()}
    assert got == {"gut": 0.5, "gute": 0.25, "guter": 0.25, "Krise": -0.5, "Krisen": -0.5}


def test_lexicon_rejects_non_numeric_weight(spark):
    lines = spark.createDataFrame([(1, "gut|ADJX\tviel")], "line_no bigint, line string")
    with pytest.raises(Exception):
        rs.lexicon_ingest(lines).collect()


def test_taxonomy_rejects_invalid_json(spark):
    bad = spark.createDataFrame([("t.json", '{"A": ["x"'), ], "source string, body string")
    with pytest.raises(Exception):
        rs.taxonomy_ingest(bad).collect()


@pytest.mark.parametrize(
    "lemmas,expected_sum,expected_score",
    [
        ([], 0.0, 2.5),
        (["Gut"], 0.0, 2.5),
        (["gut", "Krise"], 0.0, 2.5),
        (["gut"], 0.5, 3.112297),
        (["gut", "gut"], 1.0, 3.655293),
        (["Krisen"], -0.5, 1.887703),
        (["gut"] * 1420, 710.0, 5.0),
    ],
)
def test_sentiment(spark, lemmas, expected_sum, expected_score):
    res = make_resources(spark, lexicon_lines=LEXICON)
    text = " ".join(lemmas + ["." * 16])
    e = Enrichment(articles_df(spark, [article("a", text)]), res)
    s = e.sentiment_sums.collect()[0].sentiment_sum
    score = e.scores.collect()[0].sentiments
    assert float(s) == expected_sum
    assert round(score, 6) == expected_score and not math.isnan(score)


@pytest.mark.parametrize(
    "keywords,expected",
    [
        (["Verkehr", "Geschichte", "Sport"], ["Geschichte", "Politik", "Sport", "Umwelt"]),
        (["Klimawandel", "Geld", "Bei Tom"], ["Satire", "Umwelt", "Wirtschaft", "Wissen"]),
        (["Klausur", "Vorbereiten", "Zwei Tage", "Einfach"], []),
        (
            ["Konsum", "Wissen", "Debatte", "Spiele", "Apple", "Gehalt", "Berlin", "Film"],
            ["Arbeit", "Digital", "Gesellschaft", "Kultur", "Meinung", "Panorama", "Regional", "Wissen"],
        ),
    ],
)
def test_departments_by_author(spark, keywords, expected):
    tax = rs.taxonomy_ingest(spark.createDataFrame([("t", __import__("json").dumps(TAXONOMY))], "source string, body string"))
    arts = spark.createDataFrame([("a", keywords)], "_id string, keywords array<string>")
    assert dep.departments_by_author(arts, tax).collect()[0].departments == expected


@pytest.mark.parametrize(
    "keywords,extracted,expected",
    [
        (None, ["sport"], ["Sport"]),
        (None, ["Sport"], []),
        ([], ["sport"], []),
        (["sport"], ["sport"], []),
        (["Geld", None], ["sport"], ["Wirtschaft"]),
    ],
)
def test_department_fallback_only_for_null_keywords(spark, keywords, extracted, expected):
    tax = rs.taxonomy_ingest(spark.createDataFrame([("t", __import__("json").dumps(TAXONOMY))], "source string, body string"))
    arts = spark.createDataFrame([("a", keywords)], "_id string, keywords array<string>")
    kws = spark.createDataFrame([("a", t) for t in extracted], "_id string, term string")
    assert dep.classify_departments(arts, kws, tax).collect()[0].departments == expected


@pytest.mark.parametrize(
    "text,hits,summary",
    [
        (
            "Es bleibt mild. Die Bahn fährt. Klima und Bahn und Klima. Klima, Bahn? Nur Klima.",
            [0, 1, 3, 2, 1],
            "Klima und Bahn und Klima. Klima, Bahn? Die Bahn fährt.",
        ),
        ("Thema Klima: die Klima-Frage.", [0], ""),
        ("Die BAHN steht. Die Bahnen stehen.", [1, 0], "Die BAHN steht."),
    ],
)
def test_summary(spark, text, hits, summary):
    arts = articles_df(spark, [article("a", text)])
    kw = spark.createDataFrame([("a", ["klima", "bahn"])], "_id string, keywords_extracted array<string>")
    sents = summ.summary_sentences(arts)
    got_hits = [r.hits for r in summ.sentence_keyword_hits(sents, kw).orderBy("sent_id").collect()]
    assert got_hits == hits
    assert summ.summarize(arts, kw).collect()[0].textsum == summary


def test_hits_lower_case_a_sentence_once(spark):
    """A call for each word costs far more. The made-up words have a sigma that is last only once the marks are gone, or no longer."""
    arts = articles_df(spark, [article("a", "ΟΔΟΣ-Α steht hier. Da ist ΟΔΟΣ; und ΟΔΟ-Σ, ja.")])
    for word, hits in (("οδοσα", [1, 0]), ("οδος", [0, 2])):
        kw = spark.createDataFrame([("a", [word])], "_id string, keywords_extracted array<string>")
        rows = summ.sentence_keyword_hits(summ.summary_sentences(arts), kw)
        assert [r.hits for r in rows.orderBy("sent_id").collect()] == hits
        assert "lower(regexp_replace(" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_summary_without_keywords_is_empty(spark):
    arts = articles_df(spark, [article("a", "Klima und Bahn. Noch ein Satz.")])
    kw = spark.createDataFrame([], "_id string, keywords_extracted array<string>")
    assert summ.summarize(arts, kw).collect()[0].textsum == ""


def test_entities_keep_longest_match_and_partial_overlaps(spark):
    res = make_resources(
        spark,
        gazetteer=[("Bad Tölz", "LOC"), ("Tölz", "LOC"), ("Tölz", "LOC"), ("Ober Bad", "ORG"), ("Anna", "PER"), ("Anna", "MISC")],
    )
    arts = articles_df(spark, [article("a", "Bad Tölz wächst. Ober Bad Tölz und Anna.")])
    e = Enrichment(arts, res)
    got = sorted((r.sent_id, r.pos, r.entity, r.label) for r in e.entity_rows.collect())
    assert got == [
        (0, 0, "Bad Tölz", "LOC"),
        (1, 0, "Ober Bad", "ORG"),
        (1, 1, "Bad Tölz", "LOC"),
        (1, 4, "Anna", "MISC"),
        (1, 4, "Anna", "PER"),
    ]
    assert e.entity_arrays.collect()[0].entities == ["Bad Tölz", "Ober Bad", "Bad Tölz", "Anna"]
    from newsprism.operators import entities as ent

    by_rows = ent.extract_entities(e.tokens, res.gazetteer, res.gazetteer_vocab, res.max_phrase_words)
    assert sorted(map(tuple, by_rows.collect())) == sorted(map(tuple, e.entity_rows.collect()))


def test_blank_article_enriches_to_neutral_defaults(spark):
    res = make_resources(spark, lexicon_lines=LEXICON, taxonomy=TAXONOMY)
    e = Enrichment(articles_df(spark, [article("a", " " * 16)]), res)
    row = e.enriched.collect()[0]
    assert (row.sentiments, row.read_time, row.lemmatizer, row.keywords_extracted, row.entities, row.textsum) == (
        2.5, 0.0, [], [], [], ""
    )
    assert row.departments == []


def test_one_row_per_id_even_when_urls_repeat(spark):
    res = make_resources(spark, lexicon_lines=LEXICON, taxonomy=TAXONOMY)
    rows = [
        article("a", "Gut gemacht, sagt man hier.", long_url="https://x.example/1"),
        article("b", "Gut gemacht, sagt man dort.", long_url="https://x.example/1"),
        article("c", "Ohne Adresse geht es auch.", long_url=None),
    ]
    out = Enrichment(articles_df(spark, rows), res).enriched
    assert sorted(r._id for r in out.collect()) == ["a", "b", "c"]
    assert out.where(F.col("departments").isNull()).count() == 0


@pytest.mark.parametrize("body", ['{"A": [1]}', '{"A": ["a", 1]}', '{"A": [{"x": 2}]}', '{"A": null}', '{"A": [null]}', '{"A": ["a", null]}', '["a"]'])
def test_taxonomy_rejects_what_is_not_a_list_of_strings(spark, body):
    with pytest.raises(Exception):
        rs.taxonomy_ingest(spark.createDataFrame([("t", body)], "source string, body string")).collect()


def test_taxonomy_accepts_a_department_without_terms(spark):
    got = rs.taxonomy_ingest(spark.createDataFrame([("t", '{"A": [], "B": ["b", "b"]}')], "source string, body string"))
    assert [tuple(r) for r in got.collect()] == [("B", "b")]
