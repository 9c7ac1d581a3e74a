"""Each operator against a plain, slow version of itself on small invented tables."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from newsprism.llm import idcoder
from newsprism.llm.contamination import contamination, decontaminated
from newsprism.llm.fuzzy_lines import without_fuzzy_repeats
from newsprism.llm.language import identified, learn_languages
from newsprism.llm.mixing import cycled_weights, fit, mixed, mixture
from newsprism.llm.page_text import main_text, main_texts
from newsprism.llm.quality_model import good_only, learn_quality, scored
from newsprism.llm.quality_rules import judged
from newsprism.llm.repeats import without_repeats
from newsprism.llm.simhash import near_copies, one_of_each
from newsprism.llm.tokens import read_token_store, write_token_store

WORD = re.compile("[^\x20\x09-\x0d]+")
PLAIN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=WORD):
    return pattern.findall(text or "")


def test_repeats_equal_a_search_for_every_window(docs, texts, no_docs):
    first: dict[tuple, int] = {}
    for i, t in enumerate(texts):
        w = words(t)
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at : at + 50]), i)
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        w = words(t)
        gone = {j for at in range(len(w) - 49) if first[tuple(w[at : at + 50])] < i for j in range(at, at + 50)}
        r = got[i * 3]
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert sum(r.n_removed for r in got.values()) > 500
    assert without_repeats(no_docs).count() == 0


def test_rows_without_an_id_keep_all_words(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = spark.createDataFrame([(None, text), (None, text), (1, text), (2, text)], "doc_id long, text string")
    got = without_repeats(rows).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (0, 0), (1, 0), (2, 80)]


def test_quality_rules_count_like_a_plain_loop(docs, texts, no_docs):
    got = {r.doc_id: r for r in judged(docs).collect()}
    for i, t in enumerate(texts):
        w, seen, again = words(t), set(), 0
        for line in (t or "").split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for at in range(len(w) - 2) if runs[tuple(w[at : at + 3])] > 1 for j in range(at, at + 3)}
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        r = got[i * 3]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")))
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (again, len(repeated), failed)
        assert not (r.kept and failed)
    assert judged(no_docs).count() == 0


@pytest.mark.parametrize("sentence, kept", [
    ("Большой дом, USB кабель и GDP {0}", True),
    ("今天我们去了很远的地方看了很多有趣的东西然后大家一起回家吃饭休息聊天到很晚{0} 第二天我们又出发了", True),
    ("วันนี้เราไปเที่ยวที่ทะเลกับเพื่อนและครอบครัวแล้วกลับบ้านตอนเย็น{0} ฝนตกหนักมาก", True),
    ("BUY THIS NOW AND SAVE YOUR MONEY TODAY OFFER {0}", False),
    ("a b c d {0}", False),
    ("averyveryverylongwordwithoutanyblank{0}inbetween andanotheroneofthesamekind{0}here", False),
])
def test_quality_rules_hold_for_any_script(spark, sentence, kept):
    text = "\n".join(sentence.format("abcdefghijklmnopqrstuvwxyz"[i % 26] * (i // 26 + 1)).replace("OFFER", "OFFER" * (i + 1)) for i in range(60))
    data = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = judged(data, max_repeated=1.0).first()
    assert (row.base_failed, row.kept) == (False, kept)


def test_contamination_equals_a_search_for_every_passage(spark, docs, texts, no_docs, monkeypatch):
    w = words(texts[12])
    items = [("b", " ".join(w[3:30]).upper()), ("a", " ".join(w[10:40])), ("short", "sun a"), ("none", "!!"), (None, texts[13]), ("b", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    passages: dict[tuple, set] = {}
    for name, t in items:
        x = words((t or "").translate(LOWER), PLAIN)
        k = min(13, len(x))
        for at in range(len(x) - k + 1 if k else 0):
            passages.setdefault(tuple(x[at : at + k]), set()).add(name)

    def expected():
        for i, t in enumerate(texts):
            x, hit, found = words((t or "").translate(LOWER), PLAIN), set(), set()
            for k in {len(p) for p in passages}:
                for at in range(len(x) - k + 1):
                    if names := passages.get(tuple(x[at : at + k])):
                        hit |= set(range(at, at + k))
                        found |= names - {None}
            yield i * 3, len(x), len(hit), sorted(found)

    want = sorted(expected())
    read = lambda: sorted((r.doc_id, r.n_words, r.n_hit, r.items) for r in contamination(docs, benchmark).collect())
    assert read() == want
    kept = {r.doc_id for r in decontaminated(docs, benchmark).collect()}
    assert kept == {d for d, n, hit, _ in want if not hit or 20 * hit < n}
    cleaned = decontaminated(docs, benchmark.where("item_id = 'a'"), remove="spans")
    assert cleaned.columns == docs.columns and cleaned.count() == len(texts)
    assert {r.n_hit for r in contamination(cleaned, benchmark.where("item_id = 'a'")).collect()} == {0}
    monkeypatch.setattr("newsprism.llm.contamination.BROADCAST_BYTES", 100)
    assert read() == want
    assert contamination(no_docs, benchmark).count() == 0


@pytest.mark.parametrize("remove", ["documents", "spans"])
def test_a_benchmark_in_several_parts_cleans_like_one(spark, monkeypatch, remove):
    w = [f"v{i}" for i in range(500)]
    items = [("a", " ".join(w[20:35])), ("b", " ".join(w[30:45])), ("c", " ".join(w[200:213]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
    rows = [(1, " ".join(w), "x"), (1, " ".join(w[100:]), "y"), (None, " ".join(w[:300]), "z"), (None, "v1", "z"), (2, None, "z")]
    data = spark.createDataFrame(rows, "doc_id long, text string, row string")

    def read():
        found = contamination(data, benchmark)
        return sorted(map(str, decontaminated(data, benchmark, remove=remove).collect())), sorted(map(str, found.collect()))

    whole = read()
    assert len(whole[0]) == (3 if remove == "documents" else 5)
    monkeypatch.setattr("newsprism.llm.contamination.BROADCAST_BYTES", 50)
    assert read() == whole


def test_near_copies_equal_the_groups_of_all_pairs(docs, texts, no_docs):
    prints = []
    for t in texts:
        w = words((t or "").translate(LOWER))
        runs = [" ".join(w[i : i + 4]) for i in range(len(w) - 3)] or ([" ".join(w)] if w else [])
        hashes = [xxh64_intdigest(s.encode(), 42) for s in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_copies(docs).collect()}
    assert got == {i * 3: (prints[i], group[i] * 3) for i in range(len(texts))}
    left = one_of_each(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {g * 3 for g in group}
    assert near_copies(no_docs).count() == 0


def test_a_large_bucket_of_near_fingerprints_stays_connected(spark):
    from newsprism.llm.simhash import linked_fingerprints

    chain = [0]
    for i in range(0, 60, 2):
        chain.append(chain[-1] | 3 << i)
    spread = [c ^ (1 << b) for c in chain[:3] for b in range(50, 64)]
    prints = sorted({c if c < 1 << 63 else c - (1 << 64) for c in chain + spread})
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4).collect()
    group = {p: p for p in prints}
    for a, b in links:
        old, new = group[a], group[b]
        group = {p: new if g == old else g for p, g in group.items()}
    assert len(set(group.values())) == 1


def test_fuzzy_lines_keep_the_first_of_each_group(spark):
    base = " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(80))
    other = " ".join(f"else{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(80))
    rows = [(1, f"{base}.\n\nshort", "x"), (2, f"{other}\n{base.upper()} !", "x"), (3, f"{base}\n--\n{base} 7", "x"), (4, None, "x"), (5, "", "x"), (None, base, "x")]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in without_fuzzy_repeats(spark.createDataFrame(rows, "doc_id long, text string, removed string")).collect()}
    assert got[1] == (3, 0, f"{base}.\n\nshort") and got[2] == (2, 1, other)
    assert got[3][:2] in ((3, 1), (3, 2)) and got[3][2].startswith("--")
    assert got[4] == (0, 0, None) and got[5] == (1, 0, "") and got[None][2] == base


def test_fuzzy_lines_are_found_as_by_comparing_all_pairs(spark):
    """Made-up lines of 2 to 50 words, each followed by a copy with one word changed."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefghijklmnoprstuvwz", k=pick.randrange(2, 10))) for _ in range(3000)]
    rows = []
    for i in range(150):
        line = pick.choices(vocabulary, k=[2, 4, 5, 10, 20, 50][i % 6])
        near = list(line)
        at = pick.randrange(len(line))
        near[at] = pick.choice(vocabulary) if len(line) > 5 else near[at] + "s"
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(near))]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    a, b = (data.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    near = a.join(b, F.col("a") < F.col("b")).where("levenshtein(text_a, text_b) <= 0.2 * greatest(length(text_a), length(text_b))")
    want = {r.b for r in near.select("b").collect()}
    got = {r.doc_id for r in without_fuzzy_repeats(data).where("n_removed > 0").collect()}
    assert len(want) > 120 and got <= want and len(got) >= 0.98 * len(want)


def test_mixing_meets_targets_and_repeats_nothing_too_often(docs, texts, no_docs):
    got = mixture(docs, cycled_weights(docs)).collect()
    assert sorted((r.doc_id, r.size) for r in got) == [(i * 3, len(words(t))) for i, t in enumerate(texts)]
    assert sorted(map(str, got)) == sorted(map(str, mixture(docs, cycled_weights(docs)).collect()))
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and r.target <= 3 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sum(target.values()) == pytest.approx(sum(len(words(t)) for t in texts))
    rows = mixed(docs, cycled_weights(docs))
    assert rows.columns == docs.columns and rows.count() == sum(r.copies for r in got)
    assert mixture(no_docs, cycled_weights(no_docs)).count() == 0


def test_fit_finds_an_exact_sum():
    sizes, counts = [0, 3, 7, 50], [5, 4, 4, 2]
    for budget in (0, 3, 10, 63, 140):
        taken = fit(sizes, counts, budget)
        assert sum(s * t for s, t in zip(sizes, taken)) == budget and all(t <= c for t, c in zip(taken, counts))


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 3] * 3000, [70_000, 1] * 900, list(np.random.default_rng(1).integers(0, 50_000, 5000))])
def test_coded_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    coded = idcoder.encode(ids, 512)
    assert (idcoder.decode(coded) == ids).all()
    if len(ids):
        with pytest.raises((ValueError, IndexError)):
            idcoder.decode(coded[:13] + bytes([coded[13] ^ 1]) + coded[14:])


def test_token_store_gives_back_the_tokenizers_ids(spark, docs, texts, no_docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, at = Tokenizer.from_file(path), 0
    write_token_store(docs, f"{scratch}/tokens", path, end_id=2, block_ids=256)
    got = {r.doc_id: r for r in read_token_store(spark, f"{scratch}/tokens").collect()}
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert (got[i * 3].start, got[i * 3].ids) == (at, ids)
        at += len(ids)
    write_token_store(no_docs, f"{scratch}/none", path, end_id=2)
    assert read_token_store(spark, f"{scratch}/none").count() == 0


def test_main_text_leaves_out_what_surrounds_it():
    page = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><li>Menu</nav><div class="top ad">Buy</div>'
        "<article><header><h1>Head &amp; line</h1></header><p><b>One\n two<br><p>Three &eacute;</p><div id=comments><p>Me too</p></div></article><footer>(c)"
    )
    assert main_text(page) == "Head & line\nOne two\nThree é"
    assert main_text("just < text") == "just < text" and main_text("") == "" and main_text("<p>a<p>b<!-- c") == "a\nb"


@pytest.mark.parametrize("wrapper", ["layout has-sidebar", "elementor-widget-container", "page has-header"])
def test_a_word_in_a_class_does_not_hide_the_article(wrapper):
    body = "<p>A long enough text of the article</p>"
    side = '<div class="sidebar">Side</div><div class="related"><article>Other</article></div>'
    for page in (f"<article>{body}</article>{side}", f"<main>{body}</main>"):
        assert main_text(f'<div class="{wrapper}">{page}</div>') == "A long enough text of the article"
    assert main_text(f'<article><div class="{wrapper}">{body}</div><div class=comments>{body * 3}</div></article>') == "A long enough text of the article"
    assert main_text(f'<div class="{wrapper}">{body}</div><div class="ad">Buy</div>') == "A long enough text of the article"


def test_figures_and_formulas_of_an_article_stay():
    page = (
        "<article><p>Let <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math> be.</p>"
        "<figure><pre>code</pre><table><tr><td>cell</table><figcaption>Caption</figcaption></figure></article>"
    )
    assert main_text(page) == "Let x=2 be.\ncode\ncell\nCaption"


@pytest.mark.parametrize("part", ["<video-player>Play</video-player>", "<svg-icon></svg-icon>", "<svg/>", '<svg class="a>b" />', "<video controls>", "<svg><text>No</text></svg>", "<title-bar></title-bar>"])
def test_embedded_elements_do_not_end_the_article(part):
    text = main_text(f"<article><div><p>One {part} two</p></div><p>Three</p></article>").replace("Play ", "")
    assert text in ("One two\nThree", "One\ntwo\nThree", "One\nPlay\ntwo\nThree") or part == "<video controls>" and text == "One\nThree"


@pytest.mark.parametrize("name, stays", [("share-price", True), ("related-work", True), ("widget-code", True), ("share-buttons", False), ("related articles", False), ("newsletter_form", False)])
def test_class_names_inside_an_article_count_as_a_whole(name, stays):
    text = main_text(f'<article><p>The first and longest text of this page</p><div class="{name}">Part</div></article>')
    assert text == "The first and longest text of this page" + "\nPart" * stays


def test_headings_that_all_articles_of_a_site_have_stay(spark):
    page = "<article><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil for {0} minutes</p><div class=share>Tell all</div></article><div class=x>Same</div>"
    rows = [(i // 2, f"https://food.example/{i}", page.format(i)) for i in range(12)]
    got = {(r.page_id, r.text) for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {(i // 2, f"Ingredients\n{i} eggs\nMethod\nBoil for {i} minutes") for i in range(12)}
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_very_many_unclosed_elements_take_no_longer_each():
    start = time.process_time()
    text = main_text("".join(f"<div><span>t{i}" for i in range(10_000)))
    assert text.split() == [f"t{i}" for i in range(10_000)] and time.process_time() - start < 1


def test_branches_that_a_site_repeats_are_removed(spark):
    rows = [(i, f"https://s.example/{i}", f"<body><div class=x1>Same on all</div><div class=x2><p>Text {i}</p></div>", "h") for i in range(12)]
    rows += [(99, None, None, "h"), (100, "https://other.example/", "<p>Alone", "h")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert got == {i: f"Text {i}" for i in range(12)} | {99: "", 100: "Alone"}


def test_quality_model_tells_held_out_junk(spark, no_docs):
    rows = [(i, " ".join(f"word{(i * k) % 97}." for k in range(1, 90)) if i % 4 else "### BUY!! $$$ " * 30, int(i % 4 > 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(data.where("doc_id < 300"), data.where("doc_id < 300"))
    got = {r.doc_id: r.score for r in scored(data, model).collect()}
    assert all((got[i] >= 0.3) == bool(i % 4) for i in range(300, 400))
    assert good_only(data, model).columns == data.columns
    nothing = learn_quality(no_docs, data.limit(0))
    assert good_only(data, nothing).count() == 400


def test_language_model_tells_held_out_texts(spark, no_docs):
    pools = {"en": "the and with house which through", "de": "der und mit Haus welche durch", "fr": "le et avec maison quelle à"}
    rows = [(i, " ".join(np.random.default_rng(i).choice(pools[lang].split(), 12)), lang) for i in range(240) for lang in [list(pools)[i % 3]]]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(data.where("doc_id < 180"))
    got = identified(data.where("doc_id >= 180"), model).join(data, "doc_id").where(F.col("lang") == F.col("lang_pred"))
    assert got.count() >= 58
    odd = spark.createDataFrame([(1, None), (2, "12 !!"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identified(odd, model).collect()} == {("und", 0.0)}
    assert learn_languages(no_docs.withColumn("lang", F.col("source"))).languages == []
