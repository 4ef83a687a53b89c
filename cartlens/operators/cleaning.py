"""Cleaning of the raw feeds into validated staging frames.

Each operator is a DataFrame-to-DataFrame function over the output of
``cartlens.sources.feeds.extract``. Keep-first rules follow the feed order
``(batch_no, feed_line)``. Those of customers and deals run as map-side combined ``min_by``
aggregates, so an id repeated many times costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.joins import first_by_order, first_of_few
from cartlens.functions.parsing import (
    decimal_number,
    iso_date,
    number,
    round_half_even_cents,
    strip,
    title_case,
)

FEED_ORDER = ("batch_no", "feed_line")

CUSTOMER_COLUMNS = [
    "feed_line",
    "batch_no",
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "state",
    "country",
    "signup_date",
    "segment",
]


def normalize_customers(raw: DataFrame) -> DataFrame:
    """Strip and title-case names, places and tier; strip and lower-case email; parse signup dates."""
    tidy = {c: title_case(strip(F.col(c))) for c in ("first_name", "last_name", "city", "state", "country", "segment")}
    tidy["email"] = F.lower(strip(F.col("email")))
    tidy["signup_date"] = iso_date(F.col("signup_date"))
    return raw.withColumns(tidy).select(*CUSTOMER_COLUMNS)


def clean_customers(raw: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Normalized customers with an id and an email, first row per id (or other ``keys``) in feed order.

    Rows without id or email are dropped before the choice, so an incomplete
    record never hides a later complete one. An all-space email survives as ''.
    """
    valid = normalize_customers(raw).filter(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
    return first_by_order(valid, keys, FEED_ORDER)


def clean_deals(raw: DataFrame) -> DataFrame:
    """Deals with stripped names, lenient dates and zero-default numbers, first row per id.

    No row is dropped for missing fields; a NULL deal id is one id of its own.
    """
    typed = raw.select(
        "batch_no",
        "feed_line",
        "deal_id",
        strip(F.col("deal_name")).alias("deal_name"),
        F.coalesce(decimal_number(F.col("discount_percent"), 5, 2), F.lit(0).cast("decimal(5,2)")).alias(
            "discount_percent"
        ),
        iso_date(F.col("start_date")).alias("start_date"),
        iso_date(F.col("end_date")).alias("end_date"),
        "category",
        F.coalesce(decimal_number(F.col("min_purchase"), 18, 2), F.lit(0).cast("decimal(18,2)")).alias(
            "min_purchase"
        ),
    )
    first = first_by_order(typed, ["deal_id"], FEED_ORDER)
    return first.select(
        "deal_id", "deal_name", "discount_percent", "start_date", "end_date", "category", "min_purchase",
        "batch_no", "feed_line",
    )


def _return_flag(c) -> "F.Column":
    words = F.create_map(F.lit("true"), F.lit(True), F.lit("false"), F.lit(False))
    unreadable = F.raise_error(F.concat(F.lit("unreadable return_flag: "), c)).cast("boolean")
    read = F.coalesce(number(c) != F.lit(0.0), F.try_element_at(words, F.lower(strip(c))), unreadable)
    return F.when(c.isNull(), F.lit(False)).otherwise(read)


def coerce_transactions(raw: DataFrame) -> DataFrame:
    """Type the transaction feed leniently; no row is dropped.

    quantity: number truncated toward zero, default 1. unit_price, discount:
    number, default 0. transaction_date: ISO day or NULL. return_flag: missing is
    false, a number is true when non-zero, true/false text in any case; any other
    text stops the job.
    """
    return raw.withColumns(
        {
            "quantity": F.coalesce(number(F.col("quantity")).try_cast("int"), F.lit(1)),
            "unit_price": F.coalesce(number(F.col("unit_price")), F.lit(0.0)),
            "discount": F.coalesce(number(F.col("discount")), F.lit(0.0)),
            "transaction_date": iso_date(F.col("transaction_date")),
            "return_flag": _return_flag(F.col("return_flag")),
        }
    )


def with_amounts(tx: DataFrame) -> DataFrame:
    """Add gross, discount and net amounts with step-wise half-even rounding on doubles.

    gross = q * price, discount_amount = gross * discount, net = gross - discount_amount,
    each rounded from the previous rounded value; a return keeps gross and discount
    amounts but earns a net of 0.
    """
    gross = round_half_even_cents(F.col("quantity").cast("double") * F.col("unit_price"))
    tx = tx.withColumn("_gross", gross)
    tx = tx.withColumn("_disc", round_half_even_cents(F.col("_gross") * F.col("discount")))
    tx = tx.withColumn("_net", round_half_even_cents(F.col("_gross") - F.col("_disc")))
    return tx.withColumns(
        {
            "gross_amount": F.col("_gross").try_cast("decimal(18,2)"),
            "discount_amount": F.col("_disc").try_cast("decimal(18,2)"),
            "net_amount": F.when(F.col("return_flag"), F.lit(0).cast("decimal(18,2)")).otherwise(
                F.col("_net").try_cast("decimal(18,2)")
            ),
        }
    ).drop("_gross", "_disc", "_net")


def transaction_amounts(coerced: DataFrame) -> DataFrame:
    """The amounts of each coerced transaction line."""
    return with_amounts(coerced).select("feed_line", "transaction_id", "gross_amount", "discount_amount", "net_amount")


TRANSACTION_COLUMNS = [
    "feed_line",
    "batch_no",
    "transaction_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "transaction_date",
    "deal_id",
    "return_flag",
    "gross_amount",
    "discount_amount",
    "net_amount",
]


def require_transaction_keys(tx: DataFrame) -> DataFrame:
    """Drop rows without transaction id, customer id or date.

    The return flag is read first, so an unreadable one stops the job on these rows too.
    """
    present = F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    return tx.filter(F.when(F.col("return_flag").isNull(), F.lit(False)).otherwise(present))


def filter_known_customers(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows whose customer id is an id of ``customers`` (exact match)."""
    return tx.join(customers.select("customer_id"), "customer_id", "left_semi")


def null_unknown_deals(tx: DataFrame, deals: DataFrame) -> DataFrame:
    """Replace a deal id that ``deals`` does not know by NULL; the row stays."""
    known = deals.select(F.col("deal_id").alias("_known_deal")).filter(F.col("_known_deal").isNotNull())
    joined = tx.join(known, tx["deal_id"] == known["_known_deal"], "left")
    return joined.withColumn("deal_id", F.col("_known_deal")).drop("_known_deal")


def clean_transactions(raw: DataFrame, customers: DataFrame, deals: DataFrame) -> DataFrame:
    """Validated transactions with amounts, first surviving line per transaction id.

    ``customers`` and ``deals`` are the cleaned customers and deals of the same
    extract. Deduplication comes last, so a rejected line never hides a valid repeat.
    """
    tx = with_amounts(coerce_transactions(raw))
    tx = require_transaction_keys(tx)
    tx = filter_known_customers(tx, customers)
    tx = null_unknown_deals(tx, deals)
    return first_of_few(tx.select(*TRANSACTION_COLUMNS), ["transaction_id"], FEED_ORDER)


def etl_row_counts(feeds, batches: list[int] | None = None, kept: Mapping[str, int] | None = None) -> DataFrame:
    """Per feed and batch: rows extracted, dropped for missing keys, dropped otherwise, kept.

    Each batch is cleaned on its own, as the warehouse load does. All counts are
    conditional aggregates grouped by batch, so each feed is scanned a fixed
    number of times whatever the number of batches. When ``feeds`` hold one batch that
    was cleaned already, ``kept`` may give the rows of each feed that were left.
    """
    c_norm = normalize_customers(feeds.customers)
    c_counts = c_norm.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("customer_id").isNull() | F.col("email").isNull()).alias("dropped_missing_keys"),
    )
    c_kept = None if kept else (
        c_norm.filter(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
        .groupBy("batch_no")
        .agg(F.count_distinct("customer_id").alias("kept"))
    )

    def with_kept(counts: DataFrame, found: DataFrame | None, feed: str) -> DataFrame:
        counted = counts.withColumn("kept", F.lit(kept[feed])) if kept else counts.join(found, "batch_no", "left")
        return counted.withColumn("feed", F.lit(feed))

    customers = with_kept(c_counts, c_kept, "customers")

    d_counts = feeds.deals.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("extracted"), F.lit(0).cast("long").alias("dropped_missing_keys")
    )
    # A NULL deal id counts as one id of its own.
    d_kept = None if kept else feeds.deals.select("batch_no", "deal_id").distinct().groupBy("batch_no").agg(F.count(F.lit(1)).alias("kept"))
    deals = with_kept(d_counts, d_kept, "deals")

    t_coerced = coerce_transactions(feeds.transactions)
    t_counts = t_coerced.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(
            F.col("transaction_id").isNull() | F.col("customer_id").isNull() | F.col("transaction_date").isNull()
        ).alias("dropped_missing_keys"),
    )
    t_kept = None
    if not kept:
        # Known customers are those of the same batch.
        clean_ids = (
            c_norm.filter(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
            .select("batch_no", "customer_id")
            .distinct()
        )
        with_keys = require_transaction_keys(t_coerced).select("batch_no", "customer_id", "transaction_id")
        known = with_keys.join(clean_ids, ["batch_no", "customer_id"], "left_semi")
        t_kept = known.groupBy("batch_no").agg(F.count_distinct("transaction_id").alias("kept"))
    transactions = with_kept(t_counts, t_kept, "transactions")

    out = customers.unionByName(deals).unionByName(transactions).fillna(0, subset=["kept"])
    out = out.withColumn("dropped_other", F.col("extracted") - F.col("dropped_missing_keys") - F.col("kept"))
    if batches is not None:
        out = out.filter(F.col("batch_no").isin(batches))
    return out.select(
        "feed",
        F.col("batch_no").cast("int").alias("batch_no"),
        F.col("extracted").cast("long"),
        F.col("dropped_missing_keys").cast("long"),
        F.col("dropped_other").cast("long"),
        F.col("kept").cast("long"),
    )


def rejected_lines(feeds) -> DataFrame:
    """Every feed line that the batch-by-batch load discards, with the first reason that applies.

    In order: ``missing key``, ``unknown customer``, ``repeated`` (an earlier line of the batch with that id
    passed the checks so far), ``missing product`` and ``already loaded`` (by an earlier batch).
    Customers and deals that a later batch sends again are updates, not rejected.
    """
    def repeated(lines: DataFrame, key: str, passed: Column) -> DataFrame:
        # All lines of an id meet once, for every later comparison too; lines without one are spread by their number.
        lines = lines.withColumn("_lone", F.when(F.col(key).isNull(), F.col("feed_line"))).repartition(key, "_lone")
        return lines.withColumn("_first", F.min(F.when(passed, F.col("feed_line"))).over(Window.partitionBy(key, "_lone", "batch_no")))

    def rejected(lines: DataFrame, feed: str, key: str, reason: Column) -> DataFrame:
        found = lines.select(F.lit(feed).alias("feed"), "feed_line", "batch_no", F.col(key).alias("record_id"), reason.alias("reason"))
        return found.where(F.col("reason").isNotNull())

    again = F.col("feed_line") > F.col("_first")
    complete = F.col("customer_id").isNotNull() & F.col("email").isNotNull()
    customers = normalize_customers(feeds.customers).select("feed_line", "batch_no", "customer_id", "email")
    ids = customers.where(complete).select("batch_no", "customer_id").distinct().withColumn("_known", F.lit(True))
    known_deal = F.col("deal_id").isNotNull()
    deals = repeated(feeds.deals.select("feed_line", "batch_no", "deal_id"), "deal_id", known_deal)

    sales = coerce_transactions(feeds.transactions).select(
        "feed_line", "batch_no", "transaction_id", "customer_id", "transaction_date", "product_id"
    )
    keyed = F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    sales = repeated(sales.join(ids, ["batch_no", "customer_id"], "left"), "transaction_id", keyed & F.col("_known").isNotNull())
    kept = keyed & F.col("_known").isNotNull() & ~again & F.col("product_id").isNotNull()
    sales = sales.withColumn("_loaded", F.min(F.when(kept, F.col("batch_no"))).over(Window.partitionBy("transaction_id", "_lone")))
    reasons = (
        F.when(~keyed, "missing key").when(F.col("_known").isNull(), "unknown customer").when(again, "repeated")
        .when(F.col("product_id").isNull(), "missing product").when(F.col("_loaded") < F.col("batch_no"), "already loaded")
    )
    return (
        rejected(repeated(customers, "customer_id", complete), "customers", "customer_id", F.when(~complete, "missing key").when(again, "repeated"))
        .unionByName(rejected(deals, "deals", "deal_id", F.when(~known_deal, "missing key").when(again, "repeated")))
        .unionByName(rejected(sales, "transactions", "transaction_id", reasons))
    )


def replaced_values(feeds) -> DataFrame:
    """Every cell that cleaning replaces by a default or drops, on all lines, also those that the load discards.

    ``original`` is the cell as extracted (NULL when missing), ``replacement`` what cleaning makes of it, as
    text. Unreadable or missing numbers become a default, quantities lose their fraction, a missing return flag is
    ``false``, and an unreadable date or a deal that the batch doesn't know becomes NULL. Changes of case,
    white space or rounding aren't listed.
    """
    def replaced(lines: DataFrame, feed: str, rules: dict[str, Column]) -> DataFrame:
        cells = [
            F.when(rule.isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("original"), F.nullif(rule, F.lit("")).alias("replacement")))
            for c, rule in rules.items()
        ]
        found = lines.select(F.lit(feed).alias("feed"), "feed_line", "batch_no", F.explode(F.array_compact(F.array(*cells))).alias("cell"))
        return found.select("feed", "feed_line", "batch_no", "cell.*")

    # Each rule gives the replacement, an empty text for NULL, or NULL if the cell stays.
    def dropped_date(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & iso_date(F.col(c)).isNull(), "")

    def default(value: Column, text: str) -> Column:
        return F.when(value.isNull(), text)

    amount = number(F.col("quantity"))
    whole = amount.try_cast("int")
    quantity = F.coalesce(default(whole, "1"), F.when(amount != whole, whole.cast("string")))
    known = feeds.deals.where("deal_id is not null").select("batch_no", "deal_id", F.lit(True).alias("_known")).distinct()
    sales = feeds.transactions.join(known, ["batch_no", "deal_id"], "left")
    return (
        replaced(feeds.customers, "customers", {"signup_date": dropped_date("signup_date")})
        .union(replaced(sales, "transactions", {
            "quantity": quantity, "unit_price": default(number(F.col("unit_price")), "0"), "discount": default(number(F.col("discount")), "0"),
            "return_flag": default(F.col("return_flag"), "false"), "transaction_date": dropped_date("transaction_date"),
            "deal_id": F.when(F.col("deal_id").isNotNull() & F.col("_known").isNull(), ""),
        }))
        .union(replaced(feeds.deals, "deals", {
            "discount_percent": default(decimal_number(F.col("discount_percent"), 5, 2), "0"), "min_purchase": default(decimal_number(F.col("min_purchase"), 18, 2), "0"),
            "start_date": dropped_date("start_date"), "end_date": dropped_date("end_date"),
        }))
    )
