"""Mined negatives against sorting all scores of each anchor."""

from __future__ import annotations

import numpy as np
import pytest

from cartlens.llm import hard_negatives as hn

KIND = "vec_id long, label long, vector array<long>, is_anchor boolean, score string, key int, anchor int"


def plain_negatives(rows, positives=5, negatives=5, percent=80):
    rows = {(i, label, tuple(v), a) for i, label, v, a in rows if None not in (i, label, v, a)}
    out = []
    for anchor, label, vector, is_anchor in rows:
        if not is_anchor:
            continue
        ranked = sorted(
            (-int(np.dot(np.array(v, object), np.array(vector, object))), i, other) for i, other, v, _ in rows if i != anchor and len(v) == len(vector)
        )
        for s, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and percent * -s <= 100 * -r[0] <= 100 * -s][:negatives]
            out += [(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fit, 1)]
    return sorted(out)


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], KIND)
    return sorted(map(tuple, hn.hard_negatives(docs, **options).collect()))


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    some = [(i, int(draw.integers(0, 3)), draw.integers(-4, 9, 6).tolist(), i % 9 == 0) for i in range(400)]
    same = [(i, i % 2, [3, 3, 3, 3, 3, 3], i % 50 == 0) for i in range(400, 900)]
    return [*some, *same, some[9], (-5, 1, [0] * 6, True), (901, None, [1] * 6, True), (902, 1, None, True), (None, 1, [1] * 6, True), (903, 7, [9] * 6, True),
            (904, 1, [-9] * 6, True)]


def test_equals_sorting_all_scores(spark, rows):
    want = plain_negatives(rows)
    assert len(want) > 1000
    assert mined(spark, rows) == want


def test_small_blocks_and_many_turns_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hn, "SLICE", 7)
    assert mined(spark, rows, held=150, positives=2, negatives=3, percent=55) == plain_negatives(rows, 2, 3, 55)


def test_no_anchors_no_candidates_and_other_lengths(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, 0, [1, 2], False), (2, 0, [1, 2], False)]) == []
    assert mined(spark, [(1, 0, [1, 2], True)]) == []
    few = [(1, 0, [1, 2], True), (2, 0, [3, 3], False), (3, 1, [3, 3], False), (4, 0, [5], True), (5, 1, [5, 5, 5], False), (6, 1, [], True), (7, 1, [], False)]
    assert mined(spark, few) == [(1, 2, 1, 3, 9, 9)]


def test_keys_sort_by_anchor_falling_score_and_id():
    want = [(0, 5, False, 2), (0, 5, True, -1), (0, 5, True, 3), (0, -7, False, 1), (1, 2**62, True, 0)]
    keys = [hn.pack(np.array([a]), np.array([s]), negative, np.array([i]))[0] for a, s, negative, i in reversed(want)]
    assert list(hn.unpack(sorted(keys))) == want


def test_registered_columns_by_hand(spark, tmp_path):
    # 100 is the anchor; 7 moves from label 9 to 0, 14 from 0 to 1. Components in 256ths: 1.0 is 256.
    rows = [(100, [1.0, 0.0], 0), (7, [0.5, 9.0], 9), (14, [0.45, 0.0], 0), (3, [0.3, 0.0], 2), (5, [float("nan"), 1.0], 2), (6, [None, 1.0], 2), (8, [0.4999, 0.0], 3)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = hn.embedding_hard_negatives(spark, str(tmp_path)).orderBy("rank")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert [tuple(r) for r in found.collect()] == [(100, 7, 1, 8, 128 * 256, 127 * 256), (100, 7, 2, 14, 128 * 256, 115 * 256)]
