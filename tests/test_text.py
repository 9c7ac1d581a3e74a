from __future__ import annotations

import pytest
from builders import article, articles_df, make_resources

from newsprism.operators import summary as summ
from newsprism.operators import text as tx
from newsprism.plans.enrich import Enrichment


def _summary_sentences(spark, text):
    df = articles_df(spark, [article("a", text)])
    rows = summ.summary_sentences(df).orderBy("sent_id").collect()
    return [r.sentence for r in rows]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Dr. Meier kam. Er ging.", ["Dr. Meier kam.", "Er ging."]),
        ("Das gilt z.B. hier. Gut.", ["Das gilt z.B. hier.", "Gut."]),
        ("Am 17. Januar schneit es.", ["Am 17.", "Januar schneit es."]),
        ("Prof. Lang spricht.", ["Prof.", "Lang spricht."]),
        ("Halt! Wer da? Ich.", ["Halt! Wer da?", "Ich."]),
        ("Ja. Genau.", ["Ja. Genau."]),
        ("Eins.  Zwei.", ["Eins.", " Zwei."]),
        ("Ende. ", ["Ende."]),
        ("Kein Ende. Nie.", ["Kein Ende.", "Nie."]),
    ],
)
def test_summary_sentence_boundaries(spark, text, expected):
    assert _summary_sentences(spark, text) == expected


def test_text_stage_sentences_split_on_bang_and_line_breaks(spark):
    df = articles_df(spark, [article("a", "Halt! Wer da?\n\nIch bin es.  Gut")])
    rows = tx.sentences(df).orderBy("sent_id").collect()
    assert [(r.sent_id, r.sentence) for r in rows] == [(0, "Halt!"), (1, "Wer da?"), (2, "Ich bin es."), (3, "Gut")]


def test_blank_text_has_no_sentences(spark):
    df = articles_df(spark, [article("a", " " * 16)])
    assert tx.sentences(df).count() == 0


def test_tokens_normalization_and_reading_time(spark):
    df = articles_df(spark, [article("a", "Die U-Bahn fährt 2021.")])
    toks = tx.tokens(tx.sentences(df)).orderBy("pos").collect()
    assert [(t.pos, t.token) for t in toks] == [(0, "Die"), (1, "U-Bahn"), (2, "fährt"), (3, "2021"), (4, ".")]
    norm = tx.normalized_tokens(tx.tokens(tx.sentences(df))).orderBy("pos").collect()
    assert [t.token for t in norm] == ["Die", "UBahn", "fährt"]
    e = Enrichment(df, make_resources(spark))
    assert e.read_times.collect()[0].read_time == 2.5


def test_tokens_skip_no_break_space_but_keep_zero_width_space(spark):
    df = articles_df(spark, [article("a", "eins\u00a0zwei\u200bdrei ok")])
    toks = [t.token for t in tx.tokens(tx.sentences(df)).orderBy("pos").collect()]
    assert toks == ["eins", "zwei", "\u200b", "drei", "ok"]


def test_min_length_filter(spark):
    rows = [
        article("null", None),
        article("fifteen", "a" * 15),
        article("sixteen", "a" * 16),
        article("spaces", " " * 16),
        article("nfd", "Ü" + "b" * 14),
    ]
    kept = {r._id for r in tx.eligible(articles_df(spark, rows)).collect()}
    assert kept == {"sixteen", "spaces", "nfd"}


def test_stop_words_ignore_case_and_lemmas_take_smallest(spark):
    res = make_resources(
        spark,
        stop_words=["der", "DER", "Und"],
        lemmas=[("Häuser", "Haus"), ("Häuser", "Hausen"), ("Häuser", "Haus"), ("lief", "laufen")],
    )
    df = articles_df(spark, [article("a", "Der Hund und die Häuser lief, Lief und DER.")])
    e = Enrichment(df, res)
    lem = [r.lemma for r in e.lemmas.orderBy("sent_id", "pos").collect()]
    assert lem == ["Hund", "die", "Haus", "laufen", "Lief"]
    cleaned = [r.token for r in e.cleaned.orderBy("sent_id", "pos").collect()]
    assert cleaned == ["Hund", "die", "Häuser", "lief", "Lief"]
