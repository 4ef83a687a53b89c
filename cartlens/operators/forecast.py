"""Forecasting which buyers stay away, tested on a period the model never saw.

A customer's sales before a cut-off date describe the customer; the sales in the
days after it tell whether the customer came back. A model learned at one
cut-off is tested at the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.rfm import days_before, sales

MEASURES = ("recency", "frequency", "monetary", "deal_count")


def buyers_at(sold: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Each customer with a sale before ``cutoff``: measures of these sales, and ``churned``.

    ``churned`` is 0 when the customer buys on the cut-off date or within ``days``
    days from it, else 1. Later sales are not looked at. One aggregate gives both,
    so a customer with very many sales is reduced before the shuffle.
    """
    day = F.lit(cutoff).cast("date")
    past = F.col("sale_date") < day
    known = sold.filter(F.col("sale_date") < F.date_add(day, days)).groupBy("customer_key").agg(
        F.max(F.when(past, F.col("sale_date"))).alias("last"),
        F.count_if(past).alias("frequency"),
        F.sum(F.when(past, F.col("net_amount"))).cast("decimal(18,2)").alias("monetary"),
        F.count_distinct(F.when(past, F.col("deal_key"))).alias("deal_count"),
        F.min(F.when(past, 1).otherwise(0)).alias("churned"),
    )
    return known.filter(F.col("last").isNotNull()).select(
        "customer_key", days_before(cutoff, F.col("last")).alias("recency"), "frequency", "monetary", "deal_count", "churned"
    )


def _scaled(rows: DataFrame) -> DataFrame:
    """Measures on a logarithmic scale, as their spread grows with their size."""
    measure = {f"_{m}": F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col(m).cast("double"), F.lit(0.0)))) for m in MEASURES}
    return rows.withColumns(measure)


def with_forecast(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``churn_probability``, learned from ``churned`` and the measures of ``train``.

    With fewer than two outcomes to learn from, every row gets their mean, or 0.5 without any.
    """
    seen = train.agg(F.avg("churned").alias("mean"), F.count_distinct("churned").alias("kinds")).first()
    if seen["kinds"] < 2:
        return rows.withColumn("churn_probability", F.lit(0.5 if seen["mean"] is None else float(seen["mean"])))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="_measures"),
        StandardScaler(inputCol="_measures", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="churned", probabilityCol="_probability", regParam=1e-4),
    ]).fit(_scaled(train))
    scored = model.transform(_scaled(rows))
    return scored.withColumn("churn_probability", vector_to_array("_probability")[1]).select(*rows.columns, "churn_probability")


def backtest(wh, as_of: dt.date, days: int = 90) -> DataFrame:
    """Forecasts at ``as_of`` less ``days``, by a model of the cut-off ``days`` before, next to what happened.

    The model sees no sale from the tested cut-off on.
    """
    tested, learned = (as_of - dt.timedelta(days=n * days) for n in (1, 2))
    sold = sales(wh)
    found = with_forecast(buyers_at(sold, learned, days), buyers_at(sold, tested, days))
    ids = wh.dim_customers.select("customer_key", "customer_id")
    return found.join(ids, "customer_key").select("customer_id", *MEASURES, "churned", "churn_probability")
