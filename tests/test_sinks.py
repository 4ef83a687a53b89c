"""Sinks: staging files, the training file, the schema reset and the JDBC export."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartlens.plans import etl, jobs
from cartlens.sources.staging import read_staging, write_staging
from cartlens.sources.warehouse import TABLES


def test_staging_files_read_back_the_same_rows(spark, sf001):
    cleaned = etl.BatchLoad(jobs.feeds(spark, sf001).batch(2))
    # Made-up text with everything that a comma-separated file has to protect.
    odd = F.when(F.col("deal_id") == "D001", F.lit('a "b", c\nd\\N')).when(F.col("deal_id") == "D002", "").otherwise(F.col("deal_name"))
    cleaned.deals = cleaned.deals.withColumn("deal_name", odd)
    folder = tempfile.mkdtemp(prefix="run-")
    frames = write_staging(cleaned, folder)
    assert "feed_line" not in frames["deals"].columns + frames["dim_products"].columns
    for name, frame in frames.items():
        back = read_staging(spark, folder, name, frame.schema)
        assert back.exceptAll(frame).count() == 0 and frame.exceptAll(back).count() == 0


def test_schema_reset_is_repeatable(spark, sf001):
    first = sorted(jobs.warehouse_schema_reset(spark, sf001).collect())
    second = sorted(jobs.warehouse_schema_reset(spark, sf001).collect())
    assert first == second
    shapes = {r.table_name: (r.column_count, r.row_count) for r in first}
    assert [shapes[t][0] for t in TABLES] == [12, 6, 10, 9, 14, 9, 9]
    assert shapes["dim_products"][1] == 20 and shapes["dim_deals"][1] == 4
    assert sum(v[1] for k, v in shapes.items() if k not in ("dim_products", "dim_deals")) == 0


def test_staging_export_counts(spark, sf001):
    rows = {r.file: r.rows for r in jobs.staging_csv_export(spark, sf001).collect()}
    assert set(rows) == {"customers", "deals", "transactions", "dim_dates", "dim_products"}
    assert rows["transactions"] == jobs.clean_transactions(spark, sf001).count()


def test_jdbc_export_writes_every_table(spark, sf001):
    rows = jobs.warehouse_jdbc_export(spark, sf001).collect()
    assert {r.table_name for r in rows} == set(TABLES)
    assert all(r.rows_written == r.rows_read_back for r in rows)


def test_constraint_rows_cover_declared_rules(spark, sf001):
    rows = jobs.check_constraints(spark, sf001).collect()
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in rows}
    assert got[("fact_transactions", "transaction_id", "unique")] == 0
    assert got[("fact_transactions", "customer_key", "foreign_key")] == 0
    assert got[("dim_products", "product_name", "max_length")] > 0


def test_csv_feed_reads_like_the_table(spark, sf001):
    from cartlens.sources.feeds import CUSTOMER_FEED, read_feed

    folder = tempfile.mkdtemp(prefix="run-") + "/customers_csv"
    table = spark.read.parquet(jobs.table_path(sf001, "customer_feed"))
    # The export writes NULL as an empty cell, as a spreadsheet export would.
    table.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)
    from_csv = read_feed(spark, folder, CUSTOMER_FEED, fmt="csv")
    from_table = jobs.extract_customer_feed(spark, sf001)
    assert from_csv.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_csv).count() == 0


def test_exports_are_matched_by_header_name(spark, tmp_path):
    from cartlens.sources.feeds import DEAL_FEED, TRANSACTION_FEED, read_export

    # Made-up export with another column order, an unknown column and no deal_id.
    (tmp_path / "a.csv").write_text(
        'product_name,transaction_id,extra,customer_id,product_id,category,quantity,unit_price,discount,transaction_date,return_flag\n'
        '"12"" Pan, big\nboxed \\",T1,x, C1 ,P1,Home,2,9.99,0.1,2024-01-02,0\n'
        'Cup,T2,x,NA,P2,,1,1,0,2024-01-03,1\n'
    )
    rows = sorted(read_export(spark, str(tmp_path / "a.csv"), TRANSACTION_FEED, batch_no=2).collect(), key=lambda r: r.feed_line)
    assert [(r.feed_line, r.batch_no, r.product_name, r.customer_id, r.deal_id, r.discount) for r in rows] == [
        (1, 2, '12" Pan, big\nboxed \\', " C1 ", None, "0.1"), (2, 2, "Cup", None, None, "0"),
    ]
    with pytest.raises(ValueError, match="deal_name"):
        read_export(spark, str(tmp_path / "a.csv"), DEAL_FEED)


def test_later_batches_reach_the_reports_and_counts_stay_single(spark, tmp_path):
    source = jobs.table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "x").removesuffix("/x.parquet")
    for t in ("preload_products", "preload_deals"):
        spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{tmp_path}/{t}.parquet")
    for last in (1, 2):
        for t in ("customer_feed", "transaction_feed", "deal_feed"):
            spark.read.parquet(f"{source}/{t}.parquet").where(F.col("batch_no") <= last).write.mode("overwrite").parquet(f"{tmp_path}/{t}.parquet")
        wh = jobs.warehouse(spark, str(tmp_path))
        counts = wh.catalog.read("etl_row_counts")
        assert counts.count() == 3 * last
    etl.load_batch(wh, jobs.feeds(spark, str(tmp_path)), 2, 9, jobs.RUN_TS)
    assert wh.catalog.read("etl_row_counts").count() == 6


def test_large_spend_fits_the_stored_segments():
    assert TABLES["customer_segments"]["monetary"].dataType == TABLES["churn_predictions"]["monetary"].dataType == DecimalType(18, 2)
