"""The churn classifier: features, stratified split, scaling, weights, forest and metrics.

The model is a Spark ML ``Pipeline``: assemble the four features, standardise
them with statistics of the training part, and fit a random forest of 200
trees (depth 8, square-root feature sampling, balanced class weights, seed 42).
Fitting, scoring and evaluation are distributed MLlib jobs.

The label is ``recency > 90`` and recency is also a feature, so near-perfect
scores are expected: they measure how well the forest recovers the labelling
rule, not forecasting skill.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.parsing import timestamp_literal
from cartlens.functions.ranking import global_row_number
from cartlens.operators.kpis import round_ratio

FEATURES = ("recency", "frequency", "monetary", "deal_count")
LABEL = "churn_label"
SEED = 42


def feature_columns(df: DataFrame) -> DataFrame:
    """The four features as doubles, a missing value becoming 0."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES})


def feature_matrix(labels: DataFrame) -> DataFrame:
    """customer_id, churn_label and features = [recency, frequency, monetary, deal_count]."""
    f = feature_columns(labels)
    return f.select("customer_id", LABEL, F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def _class_counts(df: DataFrame) -> dict:
    # One row per class: a bounded result.
    return {r[0]: r[1] for r in df.groupBy(LABEL).count().collect()}


def test_quotas(counts: dict, test: float) -> dict:
    """Test rows per class: floor or ceil of test * n_c, summing to ceil(test * n)."""
    n = sum(counts.values())
    want = math.ceil(test * n - 1e-9)
    base = {c: math.floor(test * k + 1e-9) for c, k in counts.items()}
    rest = want - sum(base.values())
    order = sorted(counts, key=lambda c: (-(test * counts[c] - base[c]), c))
    for c in order[: max(rest, 0)]:
        base[c] += 1
    return base


def shuffle_key(seed: int, id_col: Column) -> Column:
    """A seeded pseudo-random order of ids that does not depend on partitioning."""
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


def stratified_split(labels: DataFrame, test: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``part`` = 'train' or 'test', keeping each class's share in both parts.

    Rows are ranked within their class by a seeded hash of the customer id; the
    first quota rows of each class form the test part. The rank is a distributed
    global row number over (class, hash, id), minus the sizes of the smaller classes.
    """
    counts = _class_counts(labels)
    quotas = test_quotas(counts, test)
    ranked = global_row_number(
        labels, [F.col(LABEL), shuffle_key(seed, F.col("customer_id")), F.col("customer_id")], name="_r"
    )
    start = {}
    acc = 0
    for c in sorted(counts):
        start[c] = acc
        acc += counts[c]
    within = F.col("_r") - _mapped(F.col(LABEL), start, 0)
    is_test = within <= _mapped(F.col(LABEL), quotas, 0)
    return ranked.withColumn("part", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_r")


def _mapped(c: Column, mapping: dict, default) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def stratified_folds(train: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` 0..k-1: within each class, rank by the seeded hash modulo k."""
    counts = _class_counts(train)
    ranked = global_row_number(
        train, [F.col(LABEL), shuffle_key(seed + 1, F.col("customer_id")), F.col("customer_id")], name="_r"
    )
    start, acc = {}, 0
    for c in sorted(counts):
        start[c] = acc
        acc += counts[c]
    within = F.col("_r") - _mapped(F.col(LABEL), start, 0) - 1
    return ranked.withColumn("fold", F.pmod(within, F.lit(k)).cast("int")).drop("_r")


def standardize_features(rows: DataFrame) -> DataFrame:
    """z = (x - mean) / sd with mean and population sd of the 'train' rows; sd 0 counts as 1."""
    f = feature_columns(rows)
    train = f.filter(F.col("part") == "train")
    stats = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]
    ).first()
    out = []
    for c in FEATURES:
        mean = stats[f"m_{c}"] or 0.0
        sd = stats[f"s_{c}"]
        sd = 1.0 if not sd else sd
        out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return f.select("customer_id", "part", *out)


def balanced_class_weights(train: DataFrame) -> DataFrame:
    """weight = n / (k * n_c) per row, n_c the size of its class."""
    counts = _class_counts(train)
    n, k = sum(counts.values()), len(counts)
    weights = {c: n / (k * m) for c, m in counts.items()}
    return train.withColumn("weight", _mapped(F.col(LABEL), weights, 0.0).cast("double"))


def forest(max_bins: int = 256) -> RandomForestClassifier:
    """200 trees, depth 8, sqrt feature sampling, weighted, seed 42.

    Spark has no "minimum rows to split"; three rows per child is the least
    that never splits a node of fewer than five.
    """
    return RandomForestClassifier(
        featuresCol="scaled",
        labelCol=LABEL,
        weightCol="weight",
        numTrees=200,
        maxDepth=8,
        minInstancesPerNode=3,
        featureSubsetStrategy="sqrt",
        maxBins=max_bins,
        seed=SEED,
    )


def churn_pipeline(classifier=None) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features_vec")
    scaler = StandardScaler(inputCol="features_vec", outputCol="scaled", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler, classifier or forest()])


def training_rows(labels: DataFrame) -> DataFrame:
    """Labelled rows with features as doubles."""
    return feature_columns(labels)


def fit(train: DataFrame, classifier=None) -> PipelineModel:
    return churn_pipeline(classifier).fit(balanced_class_weights(train))


def churn_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def auc(scored: DataFrame, score: str = "p", label: str = LABEL) -> float | None:
    """Exact ROC AUC (ties count half), or None when a class is absent."""
    counts = {r[0]: r[1] for r in scored.groupBy(label).count().collect()}
    if counts.get(0, 0) == 0 or counts.get(1, 0) == 0:
        return None
    ev = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=f"_{label}_d", metricName="areaUnderROC", numBins=0
    )
    return ev.evaluate(scored.withColumn(f"_{label}_d", F.col(label).cast("double")))


def holdout_metrics(scored: DataFrame, score: str = "p", prediction: str = "prediction") -> DataFrame:
    """rows, accuracy in percent (2 places) and ROC AUC (4 places) of scored rows."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(prediction).cast("int") == F.col(LABEL)).alias("right"),
    )
    value = auc(scored, score)
    rounded = None if value is None else round(value + 0.0, 4)
    return agg.select(
        F.col("rows").cast("long"),
        F.when(F.col("rows") > 0, round_ratio(F.col("right") * 10_000, F.col("rows")) / F.lit(100.0))
        .cast("double")
        .alias("accuracy"),
        F.lit(rounded).cast("double").alias("roc_auc"),
    )


def classification_report(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, plus macro and weighted means."""
    y, p = F.col(LABEL), F.col(prediction).cast("int")
    cm = scored.agg(
        *[F.count_if((y == a) & (p == b)).alias(f"n{a}{b}") for a in (0, 1) for b in (0, 1)]
    )

    def safe(num: Column, den: Column) -> Column:
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    cols = {}
    for c, o in ((0, 1), (1, 0)):
        tp, fp, fn = F.col(f"n{c}{c}"), F.col(f"n{o}{c}"), F.col(f"n{c}{o}")
        prec = safe(tp, tp + fp)
        rec = safe(tp, tp + fn)
        cols[f"p{c}"] = prec
        cols[f"r{c}"] = rec
        cols[f"s{c}"] = tp + fn
    cm = cm.withColumns(cols)
    cm = cm.withColumns({f"f{c}": safe(2 * F.col(f"p{c}") * F.col(f"r{c}"), F.col(f"p{c}") + F.col(f"r{c}")) for c in (0, 1)})
    total = F.col("s0") + F.col("s1")

    def w(metric: str) -> Column:
        return safe(F.col(f"{metric}0") * F.col("s0") + F.col(f"{metric}1") * F.col("s1"), total)

    rows = F.array(
        *[
            F.struct(F.lit(str(c)).alias("label"), F.col(f"p{c}").alias("precision"), F.col(f"r{c}").alias("recall"),
                     F.col(f"f{c}").alias("f1"), F.col(f"s{c}").cast("long").alias("support"))
            for c in (0, 1)
        ],
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
                 total.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), w("p").alias("precision"), w("r").alias("recall"),
                 w("f").alias("f1"), total.cast("long").alias("support")),
    )
    return cm.select(F.explode(rows).alias("r")).select(
        F.col("r.label").alias("label"),
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1").cast("double").alias("f1"),
        F.col("r.support").alias("support"),
    )


def stand_in_scores(labels: DataFrame) -> DataFrame:
    """Deterministic scores in place of the model: p = clip(recency / 180), predicted 1 when p > 0.5."""
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("recency").cast("double") / F.lit(180.0)))
    return labels.withColumn("p", p).withColumn("prediction", (F.col("p") > 0.5).cast("int"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model output with ``p`` = churned-class probability and ``prediction`` as int."""
    out = model.transform(feature_columns(rows))
    return out.withColumn("p", churn_probability(out)).withColumn("prediction", F.col("prediction").cast("int"))


def f1_score(scored: DataFrame) -> float:
    """F1 of churned customers; 0 when none is found."""
    found = scored.agg(
        F.count_if((F.col("prediction") == 1) & (F.col(LABEL) == 1)).alias("hit"),
        (F.count_if(F.col("prediction") == 1) + F.count_if(F.col(LABEL) == 1)).alias("both"),
    ).first()
    return 2 * found["hit"] / found["both"] if found["both"] else 0.0


def cross_validate(train: DataFrame, k: int = 5, classifier_factory=forest, parallelism: int = 2) -> DataFrame:
    """Per stratified fold: rows, ROC AUC and F1 of a classifier fitted on the other folds.

    Each fold is fitted once. Scaling and class weights come from the other folds alone.
    """
    folded = stratified_folds(feature_columns(train), k).persist()

    def validate(fold: int) -> tuple:
        model = fit(folded.filter(F.col("fold") != fold), classifier_factory())
        scored = score(model, folded.filter(F.col("fold") == fold)).select(LABEL, "p", "prediction").persist()
        try:
            return fold + 1, scored.count(), auc(scored), f1_score(scored)
        finally:
            scored.unpersist()

    with ThreadPoolExecutor(parallelism) as pool:
        rows = list(pool.map(inheritable_thread_target(train.sparkSession)(validate), range(k)))
    folded.unpersist()
    return train.sparkSession.createDataFrame(rows, "fold int, rows bigint, auc double, f1 double")


def cv_summary(folds: DataFrame) -> tuple[float, float]:
    """Mean and population standard deviation of the fold AUCs."""
    r = folds.agg(F.avg("auc").alias("m"), F.stddev_pop("auc").alias("s")).first()
    return r["m"], r["s"]


def feature_importance(model: PipelineModel, spark) -> DataFrame:
    """Impurity importance per feature, highest first."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    rows = list(zip(FEATURES, [float(v) for v in values]))
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")


def risk_single(p: Column, high: float = 0.7, medium: float = 0.4) -> Column:
    """Single-row rule on the unrounded probability: >= high High, >= medium Medium."""
    return F.when(p >= high, F.lit("High")).when(p >= medium, F.lit("Medium")).otherwise(F.lit("Low"))


def risk_bulk(p: Column, high: float = 0.7, medium: float = 0.4) -> Column:
    """Bulk rule on the probability rounded to 4 places: > high High, > medium Medium."""
    r = F.round(p.cast("double"), 4)
    return F.when(r > high, F.lit("High")).when(r > medium, F.lit("Medium")).otherwise(F.lit("Low"))


def risk_tiers(predictions: DataFrame, high: float = 0.7, medium: float = 0.4) -> DataFrame:
    p = F.col("churn_probability")
    return predictions.select(
        "id", "churn_probability", risk_single(p.cast("double"), high, medium).alias("tier_single"),
        risk_bulk(p, high, medium).alias("tier_bulk"),
    )


def score_whatif(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score what-if feature rows; invalid rows (missing or negative input) get NULL outputs."""
    r = requests.withColumn("deal_count", F.coalesce(F.col("deal_count"), F.lit(0.0)))
    feats = [F.col(c) for c in FEATURES]
    valid = F.col("recency").isNotNull() & F.col("frequency").isNotNull() & F.col("monetary").isNotNull()
    for c in feats:
        valid = valid & F.coalesce(c >= 0, F.lit(False))
    r = r.withColumn("valid", valid)
    good = score(model, r.filter(F.col("valid")))
    scored = good.select(
        "request_id",
        F.round(F.col("p"), 4).alias("churn_probability"),
        F.col("prediction").alias("churn_label"),
        risk_single(F.col("p")).alias("risk_category"),
        F.round(F.col("p") * 100, 1).alias("churn_pct"),
    )
    return r.select("request_id", "valid").join(scored, "request_id", "left").select(
        "request_id", "valid", "churn_probability", "churn_label", "risk_category", "churn_pct"
    )


def score_customers(model: PipelineModel, features: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Scores of every customer: probability (4 places), label, bulk-rule tier, run timestamp."""
    scored = score(model, features)
    p4 = F.round(F.col("p"), 4)
    return scored.select(
        "customer_id",
        F.col("recency").cast("double"),
        F.col("frequency").cast("double"),
        F.col("monetary").cast("double"),
        p4.alias("churn_probability"),
        F.col("prediction").alias("churn_label"),
        risk_bulk(F.col("p")).alias("risk_category"),
        timestamp_literal(run_ts).alias("predicted_at"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Write the fitted scaler and forest as one model, replacing an older one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model; a missing path is an error."""
    return PipelineModel.load(path)


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(featuresCol="scaled", labelCol=LABEL, weightCol="weight", maxIter=100)


def select_churn_model(train: DataFrame, forest_folds: DataFrame | None = None, k: int = 5) -> DataFrame:
    """Compare logistic regression with the forest by mean F1 of churned customers over the same folds.

    ``forest_folds`` is the forest's ``cross_validate`` result where it is known already.
    """
    by_model = {
        "logistic_regression": cross_validate(train, k, logistic_regression),
        "random_forest": cross_validate(train, k) if forest_folds is None else forest_folds,
    }
    f1 = {name: folds.agg(F.avg("f1")).first()[0] for name, folds in by_model.items()}
    chosen = "random_forest" if f1["random_forest"] >= f1["logistic_regression"] else "logistic_regression"
    rows = [(name, value, name == chosen) for name, value in f1.items()]
    return train.sparkSession.createDataFrame(rows, "model string, cv_f1 double, chosen boolean")
