"""Customer records over time, and accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.components import connected_components

# A change in any of these starts a new version of a customer.
VERSIONED = ("first_name", "last_name", "email", "city", "state", "country", "segment", "signup_date")


def customer_versions(wh, records: DataFrame) -> DataFrame:
    """Every version of each customer's record, with the sales loaded while it held.

    ``records`` has one cleaned row per batch and customer. A version holds from the batch that
    brought it to the one before the next version. The load keeps a batch's sales only
    for customers in that batch, so sales meet their version by customer and batch.
    """
    keys = wh.dim_customers.select("customer_key", "customer_id")
    sold = wh.facts_by_batch().where(~F.col("return_flag")).groupBy("customer_key", "batch_no").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("net_amount").alias("revenue")
    )
    in_order = Window.partitionBy("customer_id").orderBy("batch_no")
    state = F.struct(*VERSIONED)
    starts = (~F.lag(state).over(in_order).eqNullSafe(state)).cast("int")
    rows = records.select("customer_id", "batch_no", state.alias("state"), starts.alias("starts"))
    rows = rows.withColumn("version_no", F.sum("starts").over(in_order).cast("int"))
    versions = rows.join(sold.join(keys, "customer_key"), ["customer_id", "batch_no"], "left").groupBy("customer_id", "version_no").agg(
        F.min("batch_no").alias("from_batch"), F.min_by("state", "batch_no").alias("state"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )
    until = F.lead("from_batch").over(Window.partitionBy("customer_id").orderBy("version_no")) - 1
    return versions.select("customer_id", "version_no", "from_batch", until.alias("to_batch"), "state.*", "sales", "revenue")


def accounts_by_person(wh, emails: DataFrame) -> DataFrame:
    """Every customer account with its person and the sales of all that person's accounts.

    ``emails`` holds ``customer_id`` and ``email``, in any number of rows. Accounts that share an
    email, directly or over further accounts, are one person, named by the smallest
    id. An empty or missing email links nothing. Each email ties its accounts to the smallest of
    them, so an email shared by very many accounts makes no more links than accounts.
    """
    used = emails.where("customer_id is not null and email != ''").select("customer_id", "email").distinct()
    first = used.groupBy("email").agg(F.min("customer_id").alias("v"))
    people = connected_components(used.join(first, "email").select(F.col("customer_id").alias("u"), "v"))
    spend = wh.fact_transactions.where(~F.col("return_flag")).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("net_amount").alias("monetary")
    )
    accounts = wh.dim_customers.select("customer_key", "customer_id").join(people, F.col("customer_id") == F.col("node"), "left")
    accounts = accounts.select("customer_key", "customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    totals = accounts.join(spend, "customer_key", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("frequency"),
        F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(18,2)").alias("monetary"),
    )
    return accounts.join(totals, "person_id").select("customer_id", "person_id", "accounts", "frequency", "monetary")
