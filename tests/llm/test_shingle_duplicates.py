"""Near-duplicates by shingle sets against comparing every pair of documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cartlens.llm import superminhash as sm


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def plain_components(rows):
    """The smallest document id that each row reaches, by comparing every pair of sets."""
    sets = [frozenset(plain_set(text)) for _, text in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[top(i)] = top(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[top(i)] = min(lowest.get(top(i), doc_id), doc_id)
    return sorted(((d, len(sets[i]), lowest.get(top(i)) if sets[i] else d) for i, (d, _) in enumerate(rows)), key=repr)


def found_components(docs):
    rows = sm.near_duplicates(docs).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows), key=repr)


def test_equals_comparing_all_pairs_on_odd_rows(odd_docs, odd_rows, no_docs):
    assert found_components(odd_docs) == plain_components([(i, text) for i, text, _, _ in odd_rows])
    assert sm.near_duplicates(no_docs).count() == 0


def test_chains_of_copies_of_copies_are_linked(spark):
    # Made-up families: each text changes a few words of an earlier one, so that most members are not alike.
    draw = random.Random(8)
    texts = []
    for family in range(4):
        members = [[f"w{family}_{draw.randint(0, 60)}" for _ in range(80)]]
        for _ in range(60):
            words = list(draw.choice(members[-6:]))
            for _ in range(draw.randint(1, 6)):
                words[draw.randrange(80)] = f"w{family}_{draw.randint(0, 60)}"
            members.append(words)
        texts += [" ".join(words) for words in members]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    assert found_components(spark.createDataFrame(rows, "doc_id long, text string")) == plain_components(rows)


def test_links_at_the_limit(spark):
    nine, words = [f"a{i}" for i in range(10)], [f"b{i}" for i in range(11)]
    # 8 of 10 shingles are shared with the first, 8 of 11 with the second.
    rows = [(1, " ".join(nine)), (2, " ".join([*nine[:9], "x"])), (3, " ".join(words)), (4, " ".join([*words[:9], "y", "z"])),
            (5, "Alone"), (6, "aLONE"), (7, "alone alone"), (8, ""), (9, None), (10, " \t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_components(docs) == plain_components(rows)
    assert {r["doc_id"]: r["component_id"] for r in sm.near_duplicates(docs).collect()} == {i: {2: 1, 6: 5}.get(i, i) for i in range(1, 11)}


@pytest.mark.parametrize("size", [10, 40, 3000])
def test_signatures_estimate_similarity_with_less_variance(size):
    draw = np.random.default_rng(size)
    estimates = []
    for _ in range(150):
        a = draw.integers(0, 2**63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 10 :], draw.integers(0, 2**63, size // 10, dtype=np.uint64)])
        estimates.append((sm.signature(a) == sm.signature(b)).mean())
    places, similarity = sm.BANDS * sm.BAND_PLACES, 9 / 11
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert np.std(estimates) < (similarity * (1 - similarity) / places) ** 0.5 * 1.15


def test_registered_columns(spark, tmp_path):
    rows = [(4, "a b c d e f g h i j"), (2, "A b c d e f g h i j"), (9, "other words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sm.shingle_components(spark, str(tmp_path)).orderBy("doc_id")
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert [tuple(r) for r in found.collect()] == [(2, 9, 2, True), (4, 9, 2, False), (9, 1, 9, True)]
