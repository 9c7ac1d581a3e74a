from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: odd ones, then prose with exact copies, near copies and shared passages."""
    pick = random.Random(7)
    words = ["the", "a", "of", "Haus,", "été", "x1", "##", "𝒳y", "and", "Sun."] + [f"w{i}" for i in range(400)]
    prose = [" ".join(pick.choices(words, k=pick.randrange(60, 200))) for _ in range(40)]
    passage = " ".join(pick.choices(words, k=70))
    near = prose[0].split(" ")
    near[5] = "changed"
    shared = [f"{p}\n{passage} {p[:40]}" for p in prose[5:12]]
    odd = [None, "", " \n\t\n", "one", "a b\x0bc\x1cd", "é" * 5000, "same " * 300, "<|endoftext|> a  b", "a\n\n<|endoftext|> b", "\n\n x \n x \n"]
    return [*odd, *prose, *prose[:4], " ".join(near), *shared, prose[3] + " more words here"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with extra columns whose names operators use themselves."""
    rows = [(i * 3, t, ["s1", "s2", "s3", None][i % 4], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, component string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
