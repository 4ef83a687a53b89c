"""Fixtures for the training-data operators: small documents with odd rows, all made up for the tests."""

from __future__ import annotations

import random

import pytest

KIND = "doc_id long, text string, lang string, source string, n_chars long, shard string, size int, key string, _at int"


def table(spark, rows, kind=KIND):
    """Documents from (doc_id, text, lang, source), with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t), "x", 1, "k", 0) for i, t, lang, s in rows], kind)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty and very long texts, ties and repeated rows."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    some = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60))).replace("w7 ", "w7\n"), draw.choice(["en", "de", None]), draw.choice("abc")) for i in range(60)]
    long_text = "\n".join(" ".join(draw.choices(words, k=9)) for _ in range(4000))
    return [
        *some, some[3], some[3], (100, some[4][1], "en", "b"), (101, None, None, None), (102, "", "en", "a"), (103, " \n\t ", "fr", None),
        (104, long_text, "en", "a"), (105, long_text + " end", "en", "c"), (None, "no id here", "en", "a"), (None, None, None, None), (106, "\x00é!", "en", "a"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return table(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
