"""Staging files: the cleaned frames of an extract as headed CSV files.

Five files are written, each replacing the previous one: customers, deals,
transactions, dim_dates and dim_products. Reading a file back with its frame's
schema gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Headed files whose text keeps its white space, quotes (doubled) and line breaks. NULL is an
# empty cell and '' a quoted one; on reading, a text that no file has stands for the empty cell.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00empty cell", "emptyValue": "", "multiLine": True}

STAGING_FILES = ("customers", "deals", "transactions", "dim_dates", "dim_products")


def staging_frames(cleaned) -> dict[str, DataFrame]:
    """The five staging frames of a cleaned extract, by file name."""
    return {
        "customers": cleaned.customers,
        "deals": cleaned.deals.drop("batch_no", "feed_line"),
        "transactions": cleaned.transactions,
        "dim_dates": cleaned.dates,
        "dim_products": cleaned.products.drop("batch_no", "feed_line"),
    }


def write_staging(cleaned, folder: str) -> dict[str, DataFrame]:
    """Overwrite the five headed CSV files under ``folder``; returns the frames written."""
    frames = staging_frames(cleaned)
    for name, frame in frames.items():
        frame.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{folder}/{name}")
    return frames


def read_staging(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one staging file back with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(f"{folder}/{name}")
