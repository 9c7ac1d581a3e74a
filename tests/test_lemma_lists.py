"""Features found inside an article's row, against the same gathered from token rows."""

from __future__ import annotations

from builders import article, articles_df, make_resources

from newsprism.plans.enrich import Enrichment

# Made-up articles: numbers, marks inside words, stop words in capitals, names of several words, no letters.
TEXTS = {
    "a": "Der Zug nach Bad Honnef fährt gut. DER Zug steht! 3x2 U-Bahn\nBad Honnef",
    "b": "1234 5678 --- !!! 90 12",
    "c": "Züge und ΟΔΟΣ, schlecht; schlecht. Honnef Bad und ein guter Zug?",
    "d": " " * 20,
}


def enrichment(spark, rows):
    return Enrichment(articles_df(spark, rows), make_resources(
        spark,
        lexicon_lines=["gut|ADJX 0.3716 guter", "schlecht|ADJX -0.7706"],
        stop_words=["der", "und", "nach"],
        lemmas=[("fährt", "fahren"), ("steht", "stehen")],
        gazetteer=[("Bad Honnef", "LOC")],
    ))


def test_lists_equal_gathered_tokens(spark):
    e = enrichment(spark, [article(k, v) for k, v in TEXTS.items()])
    lists = e.lemma_features.drop("found")
    gathered = e.gathered_lemmas.withColumn("lemmatizer", e.gathered_lemmas["lemma_rows.lemma"]).select(lists.columns)
    assert sorted(lists.collect()) == sorted(gathered.collect())
    assert {r._id for r in lists.collect()} == {"a", "b", "c"}


def test_keywords_need_no_shuffle(spark):
    """The terms of an article are many times its size when each has a row."""
    from newsprism.operators import keywords as kw

    e = enrichment(spark, [article(k, v) for k, v in TEXTS.items()])
    lemmas = spark.createDataFrame([("a", [(0, 0, "Zug"), (0, 1, "Bonn")])], "_id string, lemma_rows array<struct<sent_id: int, pos: int, lemma: string>>")
    assert "Exchange" not in kw.extract_keywords(lemmas)._jdf.queryExecution().executedPlan().toString()
    assert e.keywords.where("_id = 'a' and rank = 1").count() == 1


def test_rows_that_share_an_id_are_one_article(spark):
    e = enrichment(spark, [article("a", TEXTS["a"]), article("a", TEXTS["c"]), article("b", TEXTS["b"])])
    assert sorted(r._id for r in e.lemma_features.collect()) == ["a", "b"]
