"""Streaming jobs over a folder of input tables, each taking (spark, data_dir).

The feed tables themselves are the stream's source; new files in them are picked up by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import jobs
from cartlens.streaming.ingest import CustomerStream, TransactionStream


def feed_source(data_dir: str, name: str) -> str:
    """A feed table as a glob, which the file source reads whether it is one file or a folder."""
    path = jobs.table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


_STREAMS: dict[str, TransactionStream] = {}


def _transactions(spark: SparkSession, data_dir: str) -> TransactionStream:
    """One transaction stream for the input files as they are now; its three results share it."""
    key = jobs.input_digest(spark, data_dir)
    if key not in _STREAMS:
        stream = TransactionStream(
            spark, feed_source(data_dir, "transaction_feed"), jobs.feeds(spark, data_dir),
            jobs.read_table(spark, data_dir, "preload_products"), jobs.read_table(spark, data_dir, "preload_deals"),
            jobs.scratch_dir(spark, "stream-transactions"), jobs.RUN_TS,
        )
        stream.run()
        _STREAMS[key] = stream
    return _STREAMS[key]


def streaming_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after the transaction feed was streamed into it."""
    return _transactions(spark, data_dir).facts()


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders of each month, kept up to date by the stream."""
    return _transactions(spark, data_dir).monthly_revenue()


def streaming_rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last purchase, number of sales and spend of each buyer, kept up to date by the stream."""
    return _transactions(spark, data_dir).rfm_base()


def streaming_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after the customer feed was streamed into it."""
    stream = CustomerStream(
        spark, feed_source(data_dir, "customer_feed"), jobs.scratch_dir(spark, "stream-customers"), jobs.RUN_TS
    )
    stream.run()
    return stream.dimension()
