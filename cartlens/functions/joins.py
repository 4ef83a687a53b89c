"""Keeping the first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row that comes first in ``order`` (ascending).

    Expressed as a ``min_by`` aggregate on a struct, which Spark evaluates with
    a partial aggregate on the map side, so a key repeated a million times sends
    one row per map task through the shuffle instead of every copy.
    """
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols]).alias("_row")
    order_key = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, order_key).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
        .select(*df.columns)
    )


def first_of_few(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Like ``first_by_order``, for keys that most rows have to themselves.

    Combining rows before the shuffle would sort all of them for next to nothing. Here each row is sorted once,
    after the shuffle, and columns that nobody asks for later aren't moved.
    """
    in_order = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_earlier", F.lag(F.lit(True)).over(in_order)).where("_earlier is null").drop("_earlier")
