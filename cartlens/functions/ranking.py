"""Global ranks and quintile scores without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task,
which does not survive a table of a hundred million customers. ``global_row_number``
instead range-partitions on the full sort key, numbers rows inside each partition,
and adds the row counts of the preceding partitions, which form a table with one
row per partition and can therefore always be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import saved


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    num_partitions: int | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order.

    With ``total_name``, also add the row count n as a column.

    The range-partitioned, locally sorted rows are checkpointed before they are
    counted: range bounds come from a sample, and a recomputed sample could move
    rows between partitions and make the counts disagree with the numbering.
    The checkpoint goes to the session's checkpoint directory, so it survives
    the loss of an executor.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = ranged.groupBy("_rank_part").agg(
        F.count(F.lit(1)).alias("_rank_rows"), F.min("_rank_id").alias("_rank_first")
    )
    offsets = offsets.withColumn(
        "_rank_offset",
        F.coalesce(
            F.sum("_rank_rows").over(
                Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    if total_name:
        offsets = offsets.withColumn(total_name, F.sum("_rank_rows").over(Window.partitionBy()))
    offsets = offsets.drop("_rank_rows")
    return (
        ranged.join(F.broadcast(offsets), "_rank_part")
        .withColumn(name, F.col("_rank_offset") + F.col("_rank_id") - F.col("_rank_first") + F.lit(1))
        .drop("_rank_part", "_rank_id", "_rank_first", "_rank_offset")
    )


# Lines of one batch lie within 2**44 of each other; keys of different batches never mix.
RUN_BITS = 44


def ordered_buckets(df: DataFrame, key: Column, buckets: int, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Add ``_rank_key`` and the pair ``_rank_run``, ``_rank_bucket``, which orders rows as ``key`` does.

    The keys of each batch (each stretch of 2**44 keys) are cut into equal-width
    buckets, as many as its share of the rows calls for.
    """
    keyed = df.withColumn("_rank_key", key.cast("long")).withColumn("_rank_run", F.shiftright("_rank_key", RUN_BITS))
    if bounds is not None and bounds[0] is not None and bounds[0] >> RUN_BITS == bounds[1] >> RUN_BITS:
        lo, hi = int(bounds[0]), int(bounds[1])
        keyed = keyed.withColumns({"_rank_lo": F.lit(lo), "_rank_span": F.lit(hi - lo + 1), "_rank_parts": F.lit(buckets)})
    else:
        runs = keyed.groupBy("_rank_run").agg(
            F.min("_rank_key").alias("_rank_lo"), (F.max("_rank_key") - F.min("_rank_key") + 1).alias("_rank_span"),
            F.count(F.lit(1)).alias("_rank_n"),
        )
        share = F.col("_rank_n") / F.sum("_rank_n").over(Window.partitionBy())
        runs = runs.withColumn("_rank_parts", F.ceil(share * buckets)).drop("_rank_n")
        keyed = keyed.join(F.broadcast(runs), "_rank_run")
    at = F.floor((F.col("_rank_key") - F.col("_rank_lo")) / F.col("_rank_span") * F.col("_rank_parts"))
    return keyed.withColumn("_rank_bucket", at).drop("_rank_lo", "_rank_span", "_rank_parts")


def ordinal_row_number(
    df: DataFrame,
    key: Column,
    name: str = "row_number",
    buckets: int | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in ascending order of ``key``, a unique integral column.

    ``bounds`` (lowest, highest possible key) may be given when known, which
    saves the aggregate that finds them; they only shape the buckets.

    Rows are numbered inside their bucket by a window partitioned on the bucket,
    and each bucket's offset comes from a table with one row per bucket. Nothing
    is sampled, so a recomputation after a lost executor gives the same numbers,
    and no checkpoint is needed. Keys that increase with arrival, such as feed
    positions or dates, spread evenly over the buckets.
    """
    if buckets is None:
        buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = ["_rank_run", "_rank_bucket"]
    with_bucket = ordered_buckets(df, key, buckets, bounds)
    before = Window.orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = with_bucket.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_rank_rows"))
    offsets = offsets.withColumn("_rank_offset", F.coalesce(F.sum("_rank_rows").over(before), F.lit(0))).drop("_rank_rows")
    local = with_bucket.withColumn("_rank_local", F.row_number().over(Window.partitionBy(*bucket).orderBy("_rank_key")))
    return (
        local.join(F.broadcast(offsets), bucket)
        .withColumn(name, (F.col("_rank_offset") + F.col("_rank_local")).cast("long"))
        .drop(*bucket, "_rank_key", "_rank_local", "_rank_offset")
    )


# Up to this many possible keys, ``dense_row_number`` broadcasts its table of 64 keys a row.
BROADCAST_KEYS = 1 << 27


def dense_row_number(df: DataFrame, key: Column, name: str = "row_number", bounds: tuple[int, int] | None = None) -> DataFrame:
    """Like ``ordinal_row_number``, for rows that have most of the keys between ``bounds``. They are neither shuffled nor sorted.

    Each 64 keys in a row make one word with a bit for each key in use. A row's number is
    the count of bits before its own. Where bounds are unknown or far apart, or a key is used twice, rows are sorted instead.
    """
    if bounds is None or bounds[0] is None or bounds[1] - bounds[0] >= BROADCAST_KEYS:
        return ordinal_row_number(df, key, name, bounds=bounds)
    at = key.cast("long")
    place = {"_word": F.shiftright(at, 6), "_bit": at.bitwiseAND(F.lit(63)).cast("int")}
    words = saved(df.select(*[c.alias(n) for n, c in place.items()]).groupBy("_word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))).alias("_bits"), F.count(F.lit(1)).alias("_rows")
    ))
    if not words.where(F.bit_count("_bits") != F.col("_rows")).isEmpty():
        return ordinal_row_number(df, key, name, bounds=bounds)
    # A million keys make a run; one row for each run is summed in a single task.
    words = words.withColumn("_run", F.shiftright("_word", 14))
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = words.groupBy("_run").agg(F.sum("_rows").alias("_n"))
    runs = runs.select("_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.sum("_rows").over(Window.partitionBy("_run").orderBy("_word")) - F.col("_rows")
    words = words.withColumn("_within", within).join(F.broadcast(runs), "_run")
    words = words.select("_word", "_bits", (F.col("_start") + F.col("_within")).alias("_before"))
    up_to = F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), F.lit(63) - F.col("_bit"))
    number = F.col("_before") + F.bit_count(F.col("_bits").bitwiseAND(up_to))
    numbered = df.withColumns(place).join(F.broadcast(words), "_word").withColumn(name, number.cast("long"))
    return numbered.drop("_word", "_bit", "_bits", "_before")


def arrival_key(batch_no: Column, feed_line: Column) -> Column:
    """One integral key ordering rows by (batch_no, feed_line); lines must stay below 2**44."""
    return batch_no.cast("long") * F.lit(1 << RUN_BITS) + feed_line.cast("long")


def quintile_bucket(k: Column, n: Column) -> Column:
    """Quintile 1..5 of rank ``k`` among ``n`` rows, with interpolated right-closed edges.

    This equals cutting ranks 1..n at their 20/40/60/80% quantiles (linear
    interpolation, right-closed bins): ``max(1, (5(k-1) + n-2) div (n-1))``,
    and 1 when n is 1.
    """
    k = k.cast("long")
    n = n.cast("long")
    bucket = F.greatest(F.lit(1), ((F.lit(5) * (k - 1) + n - 2) / (n - 1)).cast("long").cast("int"))
    return F.when(n <= 1, F.lit(1)).otherwise(F.least(F.lit(5), bucket))
