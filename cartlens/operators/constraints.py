"""Schema rules of the warehouse as violation counts.

Parquet enforces no keys, so the rules the warehouse DDL declares (unique,
not-null, foreign keys, text lengths, numeric precision) are checked as data:
one row per (table, column, rule) with the number of offending rows. All rules
of a table are conditional aggregates of a single scan; uniqueness and
foreign keys add one grouped aggregate or anti-join each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared unique and not-null columns: each surrogate key and each natural id.
UNIQUE_NOT_NULL = {
    "dim_customers": ["customer_key", "customer_id"],
    "dim_products": ["product_key", "product_id"],
    "dim_dates": ["date_key", "full_date"],
    "dim_deals": ["deal_key", "deal_id"],
    "fact_transactions": ["transaction_key", "transaction_id"],
}

# Fact columns referencing dimension keys (a NULL deal key passes).
FOREIGN_KEYS = {
    "customer_key": ("dim_customers", "customer_key"),
    "product_key": ("dim_products", "product_key"),
    "date_key": ("dim_dates", "date_key"),
    "deal_key": ("dim_deals", "deal_key"),
}

# Declared text lengths (characters) per table and column.
MAX_LENGTH = {
    "dim_customers": {
        "customer_id": 20, "first_name": 100, "last_name": 100, "email": 255, "phone": 50, "city": 100,
        "state": 50, "country": 100, "segment": 50,
    },
    "dim_products": {"product_id": 20, "product_name": 255, "category": 100},
    "dim_dates": {"month_name": 20, "day_name": 20},
    "dim_deals": {"deal_id": 20, "deal_name": 255, "category": 100},
    "fact_transactions": {"transaction_id": 20},
}

# Declared numeric (precision, scale) per table and column.
PRECISION = {
    "dim_products": {"unit_price": (10, 2)},
    "dim_deals": {"discount_percent": (5, 2), "min_purchase": (10, 2)},
    "fact_transactions": {
        "unit_price": (10, 2), "discount": (5, 4), "gross_amount": (10, 2), "discount_amount": (10, 2),
        "net_amount": (10, 2),
    },
}


def _rule_rows(table: str, df: DataFrame) -> DataFrame:
    aggs = []
    names = []
    for col in UNIQUE_NOT_NULL.get(table, []):
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"{col}|not_null"))
        # Rows a unique index would reject: non-NULL rows beyond the first of each value.
        aggs.append((F.count(F.col(col)) - F.count_distinct(F.col(col))).alias(f"{col}|unique"))
        names += [f"{col}|not_null", f"{col}|unique"]
    for col, n in MAX_LENGTH.get(table, {}).items():
        aggs.append(F.count_if(F.length(F.col(col)) > n).alias(f"{col}|max_length"))
        names.append(f"{col}|max_length")
    for col, (p, s) in PRECISION.get(table, {}).items():
        limit = F.lit(10 ** (p - s)).cast(f"decimal({p + 1},0)")
        scaled_off = F.col(col) != F.round(F.col(col), s)
        aggs.append(F.count_if((F.abs(F.col(col)) >= limit) | scaled_off).alias(f"{col}|precision"))
        names.append(f"{col}|precision")
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("k"), F.col(f"`{n}`").cast("long").alias("v")) for n in names]))
        .alias("r")
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.split(F.col("r.k"), r"\|")[0].alias("column_name"),
        F.split(F.col("r.k"), r"\|")[1].alias("rule"),
        F.col("r.v").alias("violations"),
    )


def check_constraints(wh) -> DataFrame:
    """Violations per (table_name, column_name, rule) over the five loaded tables."""
    parts = [_rule_rows(t, wh.table(t)) for t in UNIQUE_NOT_NULL]
    fact = wh.fact_transactions
    for col, (dim, key) in FOREIGN_KEYS.items():
        keys = wh.table(dim).select(F.col(key).alias(col))
        # One row per key meets the dimension, however many facts carry it.
        used = fact.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        orphans = used.join(keys, col, "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations")).select(
                F.lit("fact_transactions").alias("table_name"), F.lit(col).alias("column_name"),
                F.lit("foreign_key").alias("rule"), "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "column_name", "rule")
