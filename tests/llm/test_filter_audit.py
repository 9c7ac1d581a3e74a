from __future__ import annotations

from collections import Counter
from itertools import permutations

from newsprism.llm.filter_audit import counted_failures, removals


def failures(row, rows) -> str:
    """The filters a row fails, by their definitions."""
    text = row["text"] or ""
    words = text.encode().split()
    found = "A" * (len(words) < 200) + "B" * (2 * len(set(words)) < len(words))
    found += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)) + "D" * any(c in text for c in "#$%&*|")
    return found + "E" * any((o["text"] or "") == text and o["doc_id"] < row["doc_id"] for o in rows)


def plain_audit(rows: list[dict], marks: dict) -> dict:
    out = {}
    for part in {r["lang"] or "" for r in rows}:
        here = [(failures(r, rows), *marks.get(r["doc_id"], (0, 0))) for r in rows if (r["lang"] or "") == part]
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removed_by[name] += len(gone)
                failing = sum(name in r[0] for r in here)
                only = sum(r[0] == name for r in here)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), only, sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def test_every_order_removes_what_a_plain_loop_removes(spark, docs, texts, no_docs):
    varied = " ".join(f"w{i}" for i in range(220))
    more = [None, "", varied, varied, varied + " # X", "LOUD " * 230, varied + " #", varied]
    rows = [{"doc_id": i, "text": t, "lang": ["en", "de", None, "", "en"][i % 5]} for i, t in enumerate([*texts, *more])]
    data = spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], 1) for r in rows], "doc_id long, text string, lang string, failed int")
    marks = {i: (i % 2, int(i % 3 == 0)) for i in range(0, len(rows), 2)} | {3: (1, 1)}
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(3, None, 0)], "doc_id long, quality int, toxic int")
    got = {
        (r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
        for r in removals(counted_failures(data, labels)).collect()
    }
    assert got == plain_audit(rows, marks)
    assert len(got) == 3 * 120 * 5
    assert removals(counted_failures(no_docs.withColumn("lang", no_docs.source), labels)).count() == 0


def test_copies_share_ids_or_lack_them(spark):
    """Rows with the smallest id of a text are originals; a missing id comes after all others."""
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "a", "x"), (None, "b", "y"), (None, "b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r.part: r.removed for r in removals(counted_failures(docs, labels)).where("filter_order = 'EABCD' and step = 1").collect()}
    assert got == {"x": 2, "y": 0}
