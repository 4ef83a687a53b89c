"""Which ids of a batch were loaded before, found without comparing it with every loaded id.

Loaded ids leave marks in Bloom filters. An id's hash picks one of many filters of the
same size, and a few bits in it. An id with an unset bit is new for certain. Only the
others are looked up among the loaded ids, so marks that ids happen to share cost a
look-up but never a row. The filters take about a tenth of the room of the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The size of the bitmaps that Spark's aggregates build.
FILTER_BITS = 32_768
MARKS = 3
# Ids that a filter is made for. When it is full, one new id in 70 is looked up in vain.
FILTER_IDS = 3_000
# Up to so many ids to look up are sent to every machine, and loaded ids are then read but not moved.
BROADCAST_IDS = 1_000_000

ID_FILTERS = T.StructType([
    T.StructField("filters", T.LongType()), T.StructField("filter", T.LongType()),
    T.StructField("ids", T.LongType()), T.StructField("bits", T.BinaryType()),
])


def _placed(ids: DataFrame, filters: int) -> DataFrame:
    """``ids``, a single column, with the ``filter`` of each and the ``marks`` it leaves there."""
    name = ids.columns[0]
    marks = [F.pmod(F.xxhash64(F.lit(i), name), F.lit(FILTER_BITS)) for i in range(MARKS)]
    return ids.select(name, F.pmod(F.xxhash64(name), F.lit(filters)).alias("filter"), F.array(*marks).alias("marks"))


def id_filters(ids: DataFrame, filters: int) -> DataFrame:
    """``filters`` Bloom filters that hold ``ids``; those that stay empty have no row."""
    marks = _placed(ids, filters).select("filter", F.posexplode("marks").alias("i", "mark"))
    found = marks.groupBy("filter").agg(F.count_if(F.col("i") == 0).alias("ids"), F.bitmap_construct_agg("mark").alias("bits"))
    return found.select(F.lit(filters).cast("long").alias("filters"), "filter", "ids", "bits")


def with_new_ids(stored: DataFrame, fresh: DataFrame, loaded: DataFrame) -> DataFrame:
    """The filters after the ids in ``fresh`` have joined those in ``loaded``, which ``stored`` holds.

    Full filters are replaced by more of them, with room for as many ids again. Only
    then are all loaded ids read, so each is read about twice however many batches follow.
    """
    filters, held = stored.agg(F.max("filters"), F.sum("ids")).first()
    total = (held or 0) + fresh.count()
    if filters and total <= filters * FILTER_IDS:
        both = stored.unionByName(id_filters(fresh, filters))
        return both.groupBy("filters", "filter").agg(F.sum("ids").alias("ids"), F.bitmap_or_agg("bits").alias("bits"))
    ids = loaded.union(fresh)
    return id_filters(ids, 1 + 2 * ids.count() // FILTER_IDS)


def repeated_ids(ids: DataFrame, loaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Those of ``ids`` that are among ``loaded``, whose filters are ``stored``. Both have the same single column.

    Without filters all of ``loaded`` is returned. Few ids are marked to be broadcast, so the batch needn't be shuffled to drop them.
    """
    name = ids.columns[0]
    filters = stored.agg(F.max("filters")).first()[0]
    if not filters:
        return loaded

    def is_set(mark):
        byte = F.conv(F.hex(F.substr("bits", F.floor(mark / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        return F.getbit(byte, (mark % 8).cast("int")) == 1

    maybe = _placed(ids, filters).join(stored.drop("filters"), "filter").where(F.forall("marks", is_set)).select(name).checkpoint()
    n = maybe.count()
    if n == 0:
        return F.broadcast(maybe)
    # No more ids than these can be repeated.
    return F.broadcast(loaded.join(F.broadcast(maybe), name, "left_semi")) if n <= BROADCAST_IDS else loaded.join(maybe, name, "left_semi")
