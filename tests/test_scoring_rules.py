"""Quintiles, segment labels, churn risk and model risk tiers at their thresholds."""

from __future__ import annotations

import itertools

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.functions.ranking import arrival_key, global_row_number, ordered_buckets, ordinal_row_number, quintile_bucket
from cartlens.operators import churn, rfm


def _bucket(k: int, n: int) -> int:
    return 1 if n <= 1 else max(1, (5 * (k - 1) + n - 2) // (n - 1))


def test_seven_distinct_values_give_the_interpolated_quintiles(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "k int")
    got = [r[0] for r in df.select(quintile_bucket(F.col("k"), F.lit(7))).collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize("n", list(range(2, 120)))
def test_bucket_formula_equals_qcut_of_ranks(n):
    ranks = pd.Series(range(1, n + 1))
    expected = pd.qcut(ranks, 5, labels=False) + 1
    assert [_bucket(k, n) for k in range(1, n + 1)] == expected.tolist()


def test_recency_ties_share_a_score(spark):
    rows = [("a", 10), ("b", 10), ("c", 20), ("d", 30), ("e", 30), ("f", 40), ("g", 50)]
    df = spark.createDataFrame(rows, "customer_id string, recency_days int")
    got = {r.customer_id: r.r_score for r in rfm.recency_score(df).collect()}
    assert got["a"] == got["b"] == 5
    assert got["d"] == got["e"]
    assert got["g"] == 1
    scores = [got[c] for c, _ in rows]
    assert scores == sorted(scores, reverse=True)


def test_all_125_triples_cover_the_eight_labels(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int").withColumn("score", F.col("r") + F.col("f") + F.col("m"))
    out = df.withColumn("label", rfm.segment_label(F.col("r"), F.col("f"), F.col("score"))).collect()
    assert {r.label for r in out} == set(rfm.SEGMENT_LABELS)
    assert all(r.r == 3 and r.f <= 2 for r in out if r.label == "Needs Attention")


def test_churn_risk_thresholds(spark):
    df = spark.createDataFrame([(60, 10), (61, 10), (120, 10), (121, 10), (10, 5), (10, 9)], "rec int, score int")
    got = [r[0] for r in df.select(rfm.churn_risk(F.col("rec"), F.col("score"))).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "High", "Medium"]


def test_risk_tier_boundaries(spark):
    df = spark.createDataFrame([(0.4,), (0.7,), (0.39995,), (0.70004,)], "p double")
    single = [r[0] for r in df.select(churn.risk_single(F.col("p"))).collect()]
    bulk = [r[0] for r in df.select(churn.risk_bulk(F.col("p"))).collect()]
    assert single[:2] == ["Medium", "High"]
    assert bulk[:2] == ["Low", "Medium"]
    assert bulk[2:] == ["Low", "Medium"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=300), st.integers(1, 9))
def test_global_row_number_is_a_total_order_rank(spark, values, parts):
    rows = [(v, f"id{i:04d}") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "v int, customer_id string").repartition(parts)
    got = global_row_number(df, [F.col("v"), F.col("customer_id")], name="k", num_partitions=parts, total_name="n")
    got = sorted((r.v, r.customer_id, r.k, r.n) for r in got.collect())
    assert [g[2] for g in got] == list(range(1, len(rows) + 1))
    assert {g[3] for g in got} == {len(rows)}


@settings(max_examples=10, deadline=None)
@given(st.sets(st.integers(min_value=0, max_value=10**9), min_size=1, max_size=200), st.integers(1, 16))
def test_ordinal_row_number_follows_the_key(spark, keys, buckets):
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    got = ordinal_row_number(df, F.col("key"), name="k", buckets=buckets).collect()
    assert sorted((r.key, r.k) for r in got) == list(zip(sorted(keys), range(1, len(keys) + 1)))


def test_ordinal_row_number_spreads_every_batch(spark):
    rows = spark.range(6000).select((F.col("id") % 3 + 1).alias("batch_no"), F.col("id").alias("feed_line"))
    key = arrival_key(F.col("batch_no"), F.col("feed_line"))
    ranked = ordinal_row_number(rows, key, name="k", buckets=30)
    order = [(r.batch_no, r.feed_line) for r in ranked.orderBy("k").collect()]
    assert order == sorted(order) and sorted(r.k for r in ranked.collect()) == list(range(1, 6001))
    sizes = [r["count"] for r in ordered_buckets(rows, key, 30).groupBy("_rank_run", "_rank_bucket").count().collect()]
    assert len(sizes) == 30 and max(sizes) <= 201


def test_stratified_quotas_are_floor_or_ceil():
    for n0 in range(0, 40):
        for n1 in range(1, 40):
            q = churn.test_quotas({0: n0, 1: n1} if n0 else {1: n1}, 0.2)
            total = n0 + n1
            assert sum(q.values()) == -(-2 * total // 10)
            for c, k in ({0: n0, 1: n1} if n0 else {1: n1}).items():
                assert int(0.2 * k) <= q[c] <= -(-2 * k // 10)
