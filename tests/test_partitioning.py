"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cartlens.functions.ranking import dense_row_number, ordinal_row_number
from cartlens.operators import cleaning, rfm
from cartlens.plans import etl, jobs
from cartlens.sources.feeds import Feeds


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _shuffled(f: Feeds, parts: int) -> Feeds:
    def mix(df):
        return df.repartition(parts).orderBy(F.rand(7))

    return Feeds(mix(f.customers), mix(f.transactions), mix(f.deals))


def _same(a, b) -> None:
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_cleaning_ignores_partitioning(spark, small, parts):
    plain = jobs.feeds(spark, small)
    mixed = _shuffled(plain, parts)

    def clean(f):
        return cleaning.clean_transactions(
            f.transactions, cleaning.clean_customers(f.customers), cleaning.clean_deals(f.deals)
        )

    _same(clean(plain), clean(mixed))


def test_load_and_scores_ignore_partitioning(spark, small):
    plain = jobs.feeds(spark, small)
    mixed = _shuffled(plain, 3)
    seeds = (jobs.read_table(spark, small, "preload_products"), jobs.read_table(spark, small, "preload_deals"))
    a = etl.run_etl(spark, plain, tempfile.mkdtemp(prefix="run-"), *seeds, jobs.RUN_TS)
    b = etl.run_etl(spark, mixed, tempfile.mkdtemp(prefix="run-"), *seeds, jobs.RUN_TS)
    _same(etl.fact_rows(a), etl.fact_rows(b))
    _same(a.dim_customers.drop("created_at"), b.dim_customers.drop("created_at"))
    _same(rfm.rfm_scores(a), rfm.rfm_scores(b))


def test_dense_numbers_follow_the_keys_without_moving_rows(spark):
    rows = spark.range(1, 200_000).where("id % 3 != 0 and id not between 70000 and 90000").select((F.col("id") + 2**44).alias("k"), F.lit("text").alias("t"))
    mixed, bounds = rows.repartition(5), (2**44 + 1, 2**44 + 200_000)
    numbered = dense_row_number(mixed, F.col("k"), bounds=bounds)
    _same(numbered, ordinal_row_number(mixed, F.col("k"), bounds=bounds).select(*numbered.columns))
    placed = dense_row_number(mixed.withColumn("p", F.spark_partition_id()), F.col("k"), bounds=bounds)
    assert placed.where(F.col("p") != F.spark_partition_id()).isEmpty()
    twice = dense_row_number(rows.union(rows.limit(1)), F.col("k"), bounds=bounds)
    assert twice.select("row_number").distinct().count() == rows.count() + 1
