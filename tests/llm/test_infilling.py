from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest

from newsprism.llm.infilling import Infilling, infilled, rearrange, restore, restored, reverse


def plain_version(text: str, doc_id) -> tuple:
    """The same by slicing a list of lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), out


def test_texts_are_cut_and_exchanged_as_by_slicing(spark, docs, texts, no_docs):
    odd = ["\n", "\n\n\n", "a\nb\n", "x <S> y\nz", "<P", "<\nS>\n<", "é\n𝒳\n" * 50, None]
    rows = [(1000 + i, t) for i, t in enumerate(odd)] + [(1000, "again\nthe same id")]
    data = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id, r.text, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in restored(infilled(data)).collect())
    want = sorted((r.doc_id, r.text or "", *plain_version(r.text or "", r.doc_id)) for r in data.collect())
    assert [tuple(map(str, r)) for r in got] == [tuple(map(str, r)) for r in want]
    assert {r[3] for r in got} == {"plain", "psm", "spm"}
    assert infilled(no_docs).count() == 0


def test_a_very_long_text_comes_back(spark):
    text = "".join(f"line {i} ü\n" for i in range(300_000))
    n, form, prefix, middle, out = rearrange(text.encode(), 5, Infilling())
    assert (n, form, prefix, middle, out.decode()) == plain_version(text, 5)
    row = restored(infilled(spark.createDataFrame([(5, text)], "doc_id long, text string"))).first()
    assert (row.output, row.text) == (out.decode(), text)


def test_rates_and_marks():
    half = Infilling(rate=50, suffix_first=0, prefix=b"[pre]", suffix=b"[suf]", middle=b"[mid]")
    forms = []
    for i in range(200):
        _, form, _, _, out = rearrange(b"one\ntwo\nthree", i, half)
        assert restore(out, form, half) == b"one\ntwo\nthree"
        forms.append(form)
    assert set(forms) == {"plain", "psm"} and 60 < forms.count("psm") < 140
    with pytest.raises(ValueError):
        Infilling(prefix=b"<a<", suffix=b"<b>", middle=b"<c>")


@pytest.mark.parametrize("n", [0, 1, 2, 65_536 * 2 + 3])
def test_reversing_in_place(n):
    data = np.arange(n) % 251
    want = data[::-1].copy()
    reverse(data)
    assert (data == want).all()
