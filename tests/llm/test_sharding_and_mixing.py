"""Shards along the Hilbert curve, and mixes that meet their quotas."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartlens.llm import mixing, sharding


@pytest.mark.parametrize(("bits", "dims"), [(3, 3), (4, 2), (1, 2)])
def test_the_curve_visits_every_cell_in_single_steps(spark, bits, dims):
    axes = [f"a{i}" for i in range(dims)]
    cells = spark.range(1 << bits * dims).select(
        *[F.expr(f"cast(shiftright(id, {bits * i}) & {(1 << bits) - 1} as int)").alias(a) for i, a in enumerate(axes)]
    )
    path = sorted(sharding.with_hilbert_index(cells, axes, bits).collect(), key=lambda r: r["curve"])
    assert [r["curve"] for r in path] == list(range(1 << bits * dims))
    assert all(sum(abs(a[x] - b[x]) for x in axes) == 1 for a, b in zip(path, path[1:], strict=False))


def test_shards_are_even_and_gapless(odd_docs, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 7)
    rows = sharding.hilbert_shards(odd_docs, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(odd_rows) and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    ends = [(r["shard"], r["slot"], r["curve"]) for r in rows]
    assert [c for _, _, c in sorted(ends)] == sorted(c for _, _, c in ends)
    assert sharding.hilbert_shards(no_docs, 7).count() == 0


def test_texts_that_differ_late_lie_in_different_cells(spark):
    sources = ["common_crawl_a"] * 40 + ["common_crawl_b"] * 40 + ["books"] * 20 + [None]
    docs = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    found = sharding.hilbert_shards(docs, 4, dims=("source",)).where("source is not null").select("source", "curve").distinct().collect()
    assert [r["source"] for r in sorted(found, key=lambda r: r["curve"])] == ["books", "common_crawl_a", "common_crawl_b"]
    assert len({r["curve"] for r in found}) == 3


def test_shard_files_hold_their_rows(spark, odd_docs, tmp_path):
    sharded = sharding.hilbert_shards(odd_docs, 3)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.groupBy("shard").count().orderBy("shard").collect() == sharded.groupBy("shard").count().orderBy("shard").collect()


def test_quotas_stop_at_their_limit():
    assert mixing.quotas({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 210, 3) == {"a": 30.0, "b": 120.0, "c": 60.0}


def test_overlapping_sources_repeat_nothing_that_unused_words_can_fill():
    sizes = {("a",): 10, ("a", "b"): 30, ("b",): 5}
    flow = mixing.route(sizes, {"a": 20, "b": 25})
    assert flow[("a",), "a"] + flow[("a", "b"), "a"] == 20
    assert flow[("b",), "b"] + flow[("a", "b"), "b"] == 25
    assert all(sum(flow[p, s] for s in p) <= sizes[p] for p in sizes)
    full = mixing.route(sizes, {"a": 100, "b": 100})
    assert sum(full.values()) == 3 * 45


def test_each_source_meets_its_target(odd_docs, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(mixing, "PIECE_ROWS", 5)

    def mixed():
        return mixing.mix_sources(odd_docs, mixing.n_words(F.col("text")), F.array("source")).collect()

    rows, taken, target = mixed(), defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["sources"][0]] += r["taken"]
        target[r["sources"][0]] = r["target"]
    assert len(rows) == len(odd_rows)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mixed()))
    assert mixing.mix_sources(no_docs, mixing.n_words(F.col("text")), F.array("source")).count() == 0
    assert mixing.mixed_documents(no_docs).count() == 0
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
