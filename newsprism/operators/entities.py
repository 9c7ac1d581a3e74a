"""Named-entity mentions found by matching token n-grams against a gazetteer.

A phrase matches where its space-separated words equal consecutive tokens of one
sentence, exactly. Only tokens that occur somewhere in the gazetteer can be part
of a match, so candidates are built only from those tokens. In the enrichment
plan they arrive as a per-article array sorted by position (found in the same
pass as the lemmas), and n-grams are read off adjacent array elements
without a sort; `match_spans` does the same from a token table with windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_spans(tokens: DataFrame, gazetteer: DataFrame, vocab: DataFrame, max_words: int) -> DataFrame:
    """Every gazetteer match: (_id, sent_id, pos, n_words, entity, label)."""
    if max_words < 1:
        return tokens.sparkSession.createDataFrame(
            [], "_id string, sent_id int, pos int, n_words int, entity string, label string"
        )
    cand = tokens.join(vocab, tokens["token"] == vocab["gword"], "left_semi")
    sentence = Window.partitionBy("_id", "sent_id").orderBy("pos")
    leads = []
    for k in range(1, max_words):
        leads += [F.lead("token", k).over(sentence).alias(f"t{k}"), F.lead("pos", k).over(sentence).alias(f"p{k}")]
    cand = cand.select("_id", "sent_id", "pos", "token", *leads)
    grams = []
    for n in range(1, max_words + 1):
        parts = [F.col("token")] + [F.col(f"t{k}") for k in range(1, n)]
        consecutive = F.lit(True)
        for k in range(1, n):
            consecutive = consecutive & (F.col(f"p{k}") == F.col("pos") + k)
        grams.append(
            F.when(consecutive, F.struct(F.lit(n).alias("n_words"), F.concat_ws(" ", *parts).alias("gram")))
        )
    exploded = cand.select(
        "_id", "sent_id", "pos", F.explode(F.filter(F.array(*grams), lambda g: g.isNotNull())).alias("g")
    ).select("_id", "sent_id", "pos", "g.n_words", "g.gram")
    return exploded.join(gazetteer, exploded["gram"] == gazetteer["phrase"], "inner").select(
        "_id", "sent_id", "pos", exploded["n_words"], F.col("phrase").alias("entity"), "label"
    )


def grams_from_arrays(vocab_arrays: DataFrame, max_words: int) -> DataFrame:
    """Candidate n-grams (_id, sent_id, pos, n_words, gram) from sorted token arrays.

    `vocab_arrays` has (_id, vocab_rows): the article's gazetteer-word tokens as
    (sent_id, pos, token) structs sorted by (sent_id, pos). An n-gram starting at
    element i uses elements i .. i+n-1 when they are consecutive positions of one
    sentence.
    """
    arr = F.col("vocab_rows")

    def gram(x, i, n):
        ok = F.lit(True)
        words = [x["token"]]
        for k in range(1, n):
            other = F.try_element_at(arr, i + 1 + k)
            ok = ok & (other["sent_id"] == x["sent_id"]) & (other["pos"] == x["pos"] + k)
            words.append(other["token"])
        return F.when(
            F.coalesce(ok, F.lit(False)),
            F.struct(x["sent_id"].alias("sent_id"), x["pos"].alias("pos"), F.lit(n).alias("n_words"),
                     F.concat_ws(" ", *words).alias("gram")),
        )

    grams = F.flatten(F.transform(arr, lambda x, i: F.array(*[gram(x, i, n) for n in range(1, max_words + 1)])))
    return vocab_arrays.select("_id", F.explode(F.filter(grams, lambda g: g.isNotNull())).alias("g")).select(
        "_id", "g.*"
    )


def match_grams(grams: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Candidate n-grams that are gazetteer phrases: (_id, sent_id, pos, n_words, entity, label)."""
    return grams.join(gazetteer, grams["gram"] == gazetteer["phrase"], "inner").select(
        "_id", "sent_id", "pos", grams["n_words"], F.col("phrase").alias("entity"), "label"
    )


def drop_contained(matches: DataFrame) -> DataFrame:
    """Drop matches whose token span lies inside a longer match of the same sentence.

    A span [p, e] is inside another exactly when some span starting earlier ends
    at or after e, or a longer span starts at p. Both tests are window maxima
    over the sentence, so no pairs of matches are ever formed.
    """
    end = F.col("pos") + F.col("n_words") - 1
    earlier = (
        Window.partitionBy("_id", "sent_id").orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
    )
    same_start = Window.partitionBy("_id", "sent_id", "pos")
    flagged = matches.withColumn("end", end).select(
        "*",
        F.max("end").over(earlier).alias("max_end_before"),
        F.max("n_words").over(same_start).alias("max_len_here"),
    )
    kept = flagged.where(
        (F.col("max_end_before").isNull() | (F.col("max_end_before") < F.col("end")))
        & (F.col("max_len_here") <= F.col("n_words"))
    )
    return kept.select("_id", "sent_id", "pos", "entity", "label").distinct()


def extract_entities(tokens: DataFrame, gazetteer: DataFrame, vocab: DataFrame, max_words: int) -> DataFrame:
    """Kept gazetteer matches: (_id, sent_id, pos, entity, label), one row per label."""
    return drop_contained(match_spans(tokens, gazetteer, vocab, max_words))


def entity_arrays(entities: DataFrame) -> DataFrame:
    """Per article, one string per kept match in (sent_id, pos) order: (_id, entities)."""
    mentions = entities.select("_id", "sent_id", "pos", "entity").distinct()
    packed = F.struct("sent_id", "pos", "entity")
    return mentions.groupBy("_id").agg(
        F.transform(F.sort_array(F.collect_list(packed)), lambda s: s["entity"]).alias("entities")
    )
