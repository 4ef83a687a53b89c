"""Recency, frequency and monetary (RFM) scoring, segments and churn features.

Sales are fact rows with ``return_flag`` false; returns never count. Facts are
aggregated by ``customer_key`` first (a map-side partial aggregate, so even a
customer with a third of all lines sends one row per map task through the
shuffle), and only the per-buyer result is joined to customer names.

``as_of`` is the analysis date. It is not a cut-off: later sales count and give
a negative recency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.parsing import timestamp_literal
from cartlens.functions.ranking import global_row_number, quintile_bucket

AS_OF = dt.date(2026, 7, 1)
CHURN_DAYS = 90


def full_name(first: Column, last: Column) -> Column:
    """first name, a space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def dated_facts(wh) -> DataFrame:
    """Fact rows with their calendar date as ``sale_date``."""
    dates = wh.dim_dates.select("date_key", F.col("full_date").alias("sale_date"))
    return wh.fact_transactions.join(dates, "date_key", "inner")


def sales(wh) -> DataFrame:
    return dated_facts(wh).filter(~F.col("return_flag"))


def buyer_activity(wh, with_deals: bool = False) -> DataFrame:
    """Per customer key with a sale: last sale date, sale count, net spend (and distinct deals)."""
    aggs = [
        F.max("sale_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("net_amount").cast("decimal(18,2)").alias("monetary"),
    ]
    if with_deals:
        aggs.append(F.count_distinct("deal_key").alias("deal_count"))
    return sales(wh).groupBy("customer_key").agg(*aggs)


def days_before(as_of: dt.date | str, c: Column) -> Column:
    return F.datediff(F.lit(as_of).cast("date"), c)


def rfm_base(wh, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per buyer: name, tier, last purchase date, sale count, net spend, days since the last sale."""
    customers = wh.dim_customers.select(
        "customer_key", "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "segment",
    )
    return buyer_activity(wh).join(customers, "customer_key", "inner").select(
        "customer_id",
        "customer_name",
        "segment",
        "last_purchase_date",
        days_before(as_of, F.col("last_purchase_date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def recency_score(rfm: DataFrame) -> DataFrame:
    """r_score 1..5, most recent highest; equal recencies share a score.

    The minimum rank of a value is one plus the number of rows with a smaller
    value, read from a running sum over the histogram of recency values. The
    histogram has one row per distinct number of days, so its window and its
    join back are small whatever the number of buyers.
    """
    hist = rfm.groupBy("recency_days").agg(F.count(F.lit(1)).alias("_rows"))
    hist = hist.withColumns(
        {
            "_before": F.coalesce(
                F.sum("_rows").over(Window.orderBy("recency_days").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
            "_n": F.sum("_rows").over(Window.partitionBy()),
        }
    )
    hist = hist.select(
        "recency_days", (F.lit(6) - quintile_bucket(F.col("_before") + 1, F.col("_n"))).alias("r_score")
    )
    return rfm.join(hist, "recency_days", "left")


def frequency_monetary_scores(rfm: DataFrame) -> DataFrame:
    """f_score and m_score 1..5 from ascending row ranks, ties split by customer id."""
    ranked = global_row_number(
        rfm, [F.col("frequency"), F.col("customer_id")], name="_f_rank", total_name="_n"
    )
    ranked = ranked.withColumn("f_score", quintile_bucket(F.col("_f_rank"), F.col("_n"))).drop("_f_rank", "_n")
    ranked = global_row_number(
        ranked, [F.col("monetary"), F.col("customer_id")], name="_m_rank", total_name="_n"
    )
    return ranked.withColumn("m_score", quintile_bucket(F.col("_m_rank"), F.col("_n"))).drop("_m_rank", "_n")


RFM_COLUMNS = [
    "customer_id", "customer_name", "segment", "last_purchase_date", "recency_days", "frequency", "monetary",
    "r_score", "f_score", "m_score", "rfm_score",
]


def rfm_scores(wh, as_of: dt.date | str = AS_OF) -> DataFrame:
    """rfm_base plus r, f and m scores and their sum, 3 to 15."""
    scored = recency_score(frequency_monetary_scores(rfm_base(wh, as_of)))
    return scored.withColumn("rfm_score", F.col("r_score") + F.col("f_score") + F.col("m_score")).select(*RFM_COLUMNS)


# The eight segment labels, in rule order.
SEGMENT_LABELS = (
    "Champions",
    "Loyal Customers",
    "Promising",
    "Potential Loyalists",
    "At Risk",
    "Cannot Lose Them",
    "Lost",
    "Needs Attention",
)


def segment_label(r: Column, f: Column, score: Column) -> Column:
    """The first matching rule of the RFM segmentation."""
    return (
        F.when(score >= 13, F.lit("Champions"))
        .when(score >= 10, F.lit("Loyal Customers"))
        .when((r >= 4) & (f <= 2), F.lit("Promising"))
        .when((r >= 3) & (f >= 3), F.lit("Potential Loyalists"))
        .when(r == 2, F.lit("At Risk"))
        .when((r == 1) & (f >= 3), F.lit("Cannot Lose Them"))
        .when(r == 1, F.lit("Lost"))
        .otherwise(F.lit("Needs Attention"))
    )


def churn_risk(recency: Column, score: Column, high_days: int = 120, medium_days: int = 60) -> Column:
    """High if recency > 120 or score <= 5; Medium if recency > 60 or score <= 9; else Low."""
    return (
        F.when((recency > high_days) | (score <= 5), F.lit("High"))
        .when((recency > medium_days) | (score <= 9), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def segment_labels(scores: DataFrame) -> DataFrame:
    return scores.select(
        "customer_id", "r_score", "f_score", "rfm_score",
        segment_label(F.col("r_score"), F.col("f_score"), F.col("rfm_score")).alias("segment_label"),
    )


def churn_risk_rules(scores: DataFrame) -> DataFrame:
    return scores.select(
        "customer_id", "recency_days", "rfm_score",
        churn_risk(F.col("recency_days"), F.col("rfm_score")).alias("churn_risk"),
    )


def segments(scores: DataFrame) -> DataFrame:
    """RFM scores with segment label and rule-based churn risk."""
    return scores.withColumns(
        {
            "segment_label": segment_label(F.col("r_score"), F.col("f_score"), F.col("rfm_score")),
            "churn_risk": churn_risk(F.col("recency_days"), F.col("rfm_score")),
        }
    )


def churn_labels(wh, as_of: dt.date | str = AS_OF, days: int = CHURN_DAYS) -> DataFrame:
    """Per buyer: recency, frequency, spend, distinct deals and churn_label = recency > days."""
    ids = wh.dim_customers.select("customer_key", "customer_id")
    act = buyer_activity(wh, with_deals=True).join(ids, "customer_key", "inner")
    recency = days_before(as_of, F.col("last_purchase_date"))
    return act.select(
        "customer_id",
        "last_purchase_date",
        recency.alias("recency"),
        "frequency",
        "monetary",
        "deal_count",
        (recency > F.lit(days)).cast("int").alias("churn_label"),
    )


def scoring_features(wh, as_of: dt.date | str = AS_OF, no_sale_recency: int = 365) -> DataFrame:
    """Model features for every customer; non-buyers get recency 365 and zeros.

    Recency is floored at 0, so a sale after ``as_of`` gives 0.
    """
    act = buyer_activity(wh, with_deals=True)
    customers = wh.dim_customers.select("customer_key", "customer_id")
    joined = customers.join(act, "customer_key", "left")
    # greatest() skips NULLs, so customers without a sale are handled first.
    recency = F.when(F.col("last_purchase_date").isNull(), F.lit(no_sale_recency)).otherwise(
        F.greatest(days_before(as_of, F.col("last_purchase_date")), F.lit(0))
    )
    return joined.select(
        "customer_id",
        recency.alias("recency"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0).cast("decimal(18,2)")).alias("monetary"),
        F.coalesce(F.col("deal_count"), F.lit(0)).cast("long").alias("deal_count"),
    )


def class_balance(labels: DataFrame) -> DataFrame:
    """Total, churned and retained counts; no rows give zeros."""
    return labels.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("churn_label") == 1).cast("long").alias("churned"),
        F.count_if(F.col("churn_label") == 0).cast("long").alias("retained"),
    )


def approx_rfm_quintiles(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 20/40/60/80% quantiles of recency, frequency and spend.

    ``percentile_approx`` keeps a mergeable summary per partition, so the rank
    error is at most ``1 / accuracy`` of the rows, and the values returned are
    values of the column.
    """
    qs = F.array(*[F.lit(q / 5) for q in range(1, 5)])
    measures = ["recency_days", "frequency", "monetary"]
    agg = rfm.agg(
        *[F.percentile_approx(F.col(m).cast("double"), qs, accuracy).alias(m) for m in measures]
    )
    stacked = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("values")) for m in measures])
        ).alias("m")
    )
    return stacked.select(
        F.col("m.measure").alias("measure"), F.posexplode(F.col("m.values")).alias("pos", "value")
    ).select("measure", (F.col("pos") + 1).cast("int").alias("q"), F.col("value").cast("double"))


def approx_active_customers(wh, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per calendar month (HyperLogLog++, relative error ``rsd``)."""
    s = sales(wh)
    return (
        s.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("active_buyers"))
        .orderBy("year", "month")
    )


def segment_snapshot(scores: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The stored form of a segmentation run: scores without r, f and m, stamped with ``run_ts``."""
    seg = segments(scores)
    return seg.select(
        "customer_id",
        F.col("recency_days").cast("int"),
        "frequency",
        "monetary",
        F.col("rfm_score").cast("int"),
        "segment_label",
        "churn_risk",
        timestamp_literal(run_ts).alias("computed_at"),
    )
