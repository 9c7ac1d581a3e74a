"""Lemmas by a pretrained model of word endings, for words that no dictionary lists.

The model is a table of (ending, cut, added, weight). A rule replaces `cut` at a token's end
by `added`; a token's endings, the empty one included, each add their weight to the rule's
score. `^` and a whole word is an ending of that word alone. Rules are scored once per
distinct token, not once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.operators.joins import bounded_broadcast

START = "^"


def learned_lemmas(forms: DataFrame, model: DataFrame) -> DataFrame:
    """(form, lemma) for every distinct `form`, by the rule with the highest score.

    Only rules whose `cut` the form ends in count, and only those that leave something.
    The rule that changes nothing starts at 0, so that some rule always applies; others
    need a row for one of the form's endings. Ties go to the smaller `cut`, then the
    smaller `added`, by code point. Rows that agree but for their weight count once.
    """
    weights = model.groupBy("ending", "cut", "added").agg(F.max("weight").alias("weight"))
    longest = weights.where(~F.startswith("ending", F.lit(START))).agg(F.max(F.length("ending"))).first()[0] or 0
    form = F.col("form")
    sizes = F.sequence(F.lit(0), F.least(F.lit(longest), F.length(form)))
    endings = F.concat(F.transform(sizes, lambda n: F.right(form, n)), F.array(F.concat(F.lit(START), form)))
    forms = forms.where(form.isNotNull()).select("form").distinct()
    unchanged = forms.select("form", F.lit("").alias("cut"), F.lit("").alias("added"), F.lit(0).cast("long").alias("weight"))
    votes = forms.select("form", F.explode(endings).alias("ending")).join(bounded_broadcast(weights), "ending")
    kept = F.length(form) - F.length("cut")
    rules = (
        votes.where(F.endswith(form, F.col("cut")) & ((kept > 0) | (F.col("added") != "")))
        .select("form", "cut", "added", "weight")
        .union(unchanged)
        .groupBy("form", "cut", "added")
        .agg(F.sum("weight").alias("score"))
    )
    best = rules.groupBy("form").agg(F.min(F.struct((-F.col("score")).alias("loss"), "cut", "added")).alias("rule"))
    return best.select(
        "form", F.concat(F.left(form, F.length(form) - F.length("rule.cut")), F.col("rule.added")).alias("lemma")
    )
