"""Named entities by a pretrained sequence tagger.

The model is a table of (feature, label, weight). A token's features are `w=` itself, `s=`
its last three characters, `c=A` or `c=a` for its first character upper case or not, `l=`
and `r=` the tokens beside it, and `p=` the label before it; `l=`, `r=` and `p=` alone stand
for the edge of the sentence. Pairs without a row weigh 0. Labels are `O` and, before the
kind of entity, `B-` for its first token and `I-` for a further one.

Spark joins each token to the weights of its features. What is left depends on the label
before, so the best labels of a sentence are found together (Viterbi), for all
sentences of an Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.functions.text import token_array
from newsprism.operators.joins import bounded_broadcast

MAX_LABELS = 100
SUFFIX_LENGTH = 3


def label_names(weights: DataFrame) -> list[str]:
    """The labels that the model knows, in code point order; more than MAX_LABELS are an error."""
    labels = sorted(r[0] for r in weights.select("label").distinct().limit(MAX_LABELS + 1).collect())
    if len(labels) > MAX_LABELS:
        raise ValueError(f"the tagger has more than {MAX_LABELS} labels")
    return labels


def feature_weights(weights: DataFrame, labels: list[str]) -> DataFrame:
    """(feature, scores): one row per feature, with a weight for each of `labels`. Copies of a row count once."""
    of_label = [F.coalesce(F.max(F.when(F.col("label") == name, F.col("weight"))), F.lit(0)) for name in labels]
    return weights.groupBy("feature").agg(F.array(*of_label).alias("scores"))


def token_scores(sentences: DataFrame, weights: DataFrame, labels: list[str]) -> DataFrame:
    """(_id, sent_id, pos, token, scores) from (_id, sent_id, sentence): what each token and its neighbours say for each label."""
    words = F.col("words")

    def beside(i: Column) -> Column:
        return F.coalesce(F.get(words, i), F.lit(""))

    token = F.col("t.token")
    rows = sentences.select("_id", "sent_id", token_array(F.col("sentence")).alias("words")).select(
        "_id",
        "sent_id",
        F.posexplode(F.transform(words, lambda w, i: F.struct(w.alias("token"), beside(i - 1).alias("left"), beside(i + 1).alias("right")))).alias("pos", "t"),
    )
    features = {
        "w=": token,
        "s=": F.right(token, F.lit(SUFFIX_LENGTH)),
        "c=": F.when(token.rlike(r"^\p{Lu}"), "A").otherwise("a"),
        "l=": F.col("t.left"),
        "r=": F.col("t.right"),
    }
    scores = []
    for name, value in features.items():
        some = weights.where(F.startswith("feature", F.lit(name))).select(
            F.substring("feature", len(name) + 1, 1 << 30).alias(f"{name}key"), F.col("scores").alias(f"{name}scores")
        )
        rows = rows.join(bounded_broadcast(some), value == F.col(f"{name}key"), "left")
        scores.append(F.col(f"{name}scores"))
    total = F.array(*[sum((F.coalesce(F.get(s, F.lit(i)), F.lit(0)) for s in scores), F.lit(0)) for i in range(len(labels))])
    return rows.select("_id", "sent_id", "pos", token.alias("token"), total.cast("array<bigint>").alias("scores"))


def tag_entities(sentences: DataFrame, model: DataFrame) -> DataFrame:
    """(_id, sent_id, pos, entity, label): every mention that the model finds, at its first token.

    `sentences` has (_id, sent_id, sentence), `model` (feature, label, weight). `entity` is
    the mention's tokens with single blanks between them. A further token (`I-`) that does
    not follow one of its own kind begins a mention. Of equally good labellings the one whose
    last label comes first by code point is taken, and so on back to the first token.
    """
    labels = label_names(model) or ["O"]
    weights = feature_weights(model, labels)
    before = {r.feature[2:]: r.scores for r in weights.where(F.startswith("feature", F.lit("p="))).limit(MAX_LABELS + 2).collect()}
    steps = np.array([before.get(name, [0] * len(labels)) for name in ["", *labels]], np.int64)
    row = F.struct("pos", "token", "scores")
    gathered = token_scores(sentences, weights, labels).groupBy("_id", "sent_id").agg(F.sort_array(F.collect_list(row)).alias("tokens"))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"].flatten()
            lengths = np.asarray(batch["tokens"].value_lengths())
            scores = np.asarray(tokens.field("scores").flatten()).reshape(len(tokens), -1)
            yield _mentions(batch, tokens.field("token"), lengths, best_labels(scores, lengths, steps), labels)

    return gathered.mapInArrow(tag, f"_id {sentences.schema['_id'].dataType.simpleString()}, sent_id int, pos int, entity string, label string")


def best_labels(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The labels with the greatest sum for each sentence.

    `scores` (tokens, labels) holds the sentences in turn, `lengths` their tokens. `steps`
    has a row for the start of a sentence and one for each label before.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    n_left = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    came_from = np.zeros(scores.shape, np.int16)
    best = np.zeros((len(lengths), scores.shape[1]), np.int64)
    for at, n in enumerate(n_left):
        rows = starts[:n] + at
        if at == 0:
            best[:n] = steps[0] + scores[rows]
            continue
        ways = best[:n, :, None] + steps[None, 1:]
        came_from[rows] = ways.argmax(axis=1)
        best[:n] = ways.max(axis=1) + scores[rows]
    out = np.zeros(len(scores), np.int64)
    label = best.argmax(axis=1)
    for at in range(len(n_left) - 1, -1, -1):
        n = n_left[at]
        rows = starts[:n] + at
        out[rows] = label[:n]
        label[:n] = came_from[rows, label[:n]]
    return out


def _mentions(batch: pa.RecordBatch, tokens: pa.Array, lengths: np.ndarray, found: np.ndarray, labels: list[str]) -> pa.RecordBatch:
    kinds = np.array([name[2:] for name in labels])[found]
    inside = np.array([name != "O" for name in labels])[found]
    further = np.array([name.startswith("I-") for name in labels])[found]
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    follows = np.zeros(len(found), bool)
    follows[1:] = further[1:] & inside[:-1] & (kinds[1:] == kinds[:-1]) & (sentence[1:] == sentence[:-1])
    begins = np.flatnonzero(inside & ~follows)
    stops = np.flatnonzero(~follows)
    ends = np.append(stops, len(found))[np.searchsorted(stops, begins, side="right")]
    of = sentence[begins]
    return pa.RecordBatch.from_arrays(
        [
            batch["_id"].take(pa.array(of)),
            batch["sent_id"].take(pa.array(of)),
            pa.array((begins - (np.cumsum(lengths) - lengths)[of]).astype(np.int32)),
            pa.array([" ".join(tokens[a:b].to_pylist()) for a, b in zip(begins.tolist(), ends.tolist())], pa.string()),
            pa.array(kinds[begins].tolist(), pa.string()),
        ],
        ["_id", "sent_id", "pos", "entity", "label"],
    )
