"""Predictive delay alerts: learn late delivery from delivered orders, score open ones.

Each order gets features from its own dates and value, its route (distance,
travel time, efficiency, traffic), its warehouse (processing time) and its
scans so far (count, delayed scans, mean delay minutes). Scans are reduced to
one row per order and routes to one row per route before they meet the orders;
the warehouse register is broadcast. A logistic regression (Spark ML, trained
with distributed aggregation) is fitted on delivered orders whose delay is
known and scores orders not delivered yet; an alert is raised when the
probability of a late delivery reaches the threshold. Fitting passes over its rows
many times, so the features and the training rows are each stored once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.functions.measures import delay_days, is_closed
from shipsight.operators.stats import scan_stats
from shipsight.sources.storage import new_run_dir, save_snapshot

FEATURES = [
    "lead_days",
    "order_value",
    "order_month",
    "order_weekday",
    "distance_km",
    "travel_time_min",
    "efficiency",
    "traffic_delay_min",
    "processing_time_min",
    "scans",
    "delayed_scans",
    "mean_scan_delay",
    "route_late_share",
    "warehouse_late_share",
]


def order_features(
    orders: DataFrame, route_dim: DataFrame, warehouses: DataFrame, scans: DataFrame
) -> DataFrame:
    """One row per order: ids, ``label`` (1 late, 0 not, NULL unknown), ``is_open`` and the features."""
    per_order_scans = scan_stats(scans).select(
        "order_id",
        "scans",
        "delayed_scans",
        (F.col("minutes_sum") / F.col("minutes_n")).alias("mean_scan_delay"),
    )
    routes = route_dim.select(
        "route_id",
        F.col("distance_km").cast("double").alias("distance_km"),
        F.col("average_travel_time_min").cast("double").alias("travel_time_min"),
        F.try_divide(F.col("distance_km"), F.col("average_travel_time_min")).cast("double").alias("efficiency"),
        F.col("traffic_delay_min").cast("double").alias("traffic_delay_min"),
    )
    sites = warehouses.select(
        "warehouse_id",
        F.col("average_processing_time_min").cast("double").alias("processing_time_min"),
    )
    delay = delay_days()
    base = orders.select(
        "order_id",
        "route_id",
        "warehouse_id",
        F.when(delay.isNotNull(), F.when(delay > 0, 1.0).otherwise(0.0)).alias("label"),
        (F.col("actual_delivery_date").isNull() & ~is_closed()).alias("is_open"),
        F.datediff("expected_delivery_date", "order_date").cast("double").alias("lead_days"),
        F.col("order_value").cast("double").alias("order_value"),
        F.month("order_date").cast("double").alias("order_month"),
        F.dayofweek("order_date").cast("double").alias("order_weekday"),
    )
    joined = (
        base.join(routes, "route_id", "left")
        .join(F.broadcast(sites), "warehouse_id", "left")
        .join(per_order_scans, "order_id", "left")
    )
    return joined.fillna(0, subset=["scans", "delayed_scans"]).withColumns(
        {c: F.col(c).cast("double") for c in ("scans", "delayed_scans")}
    )


@dataclass(frozen=True)
class DelayModel:
    model: PipelineModel
    threshold: float

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(features)
        p = vector_to_array(F.col("probability"))[1]
        return scored.select(
            "order_id",
            "route_id",
            "warehouse_id",
            F.round(p, 6).alias("late_probability"),
            (p >= F.lit(self.threshold)).alias("alert"),
        )


def with_history(features: DataFrame, labelled: DataFrame, among: bool = False) -> DataFrame:
    """Add the late share of the other ``labelled`` orders on each order's route and at its warehouse.

    ``among`` says that ``features`` are the labelled orders themselves; each is
    then left out of its own shares, which would otherwise give its label away.
    """
    own, one = (F.col("label"), 1) if among else (F.lit(0.0), 0)
    out = features
    for key, name in (("route_id", "route_late_share"), ("warehouse_id", "warehouse_late_share")):
        shares = labelled.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.sum("label").alias("_late"), F.count("label").alias("_orders")
        )
        share = F.try_divide(F.col("_late") - own, F.col("_orders") - one)
        out = out.join(shares, key, "left").withColumn(name, share).drop("_late", "_orders")
    return out


def _stored(df: DataFrame) -> DataFrame:
    return save_snapshot(df, new_run_dir(df.sparkSession, "predictive_delay_alerts"))


def fit_delay_model(training: DataFrame, threshold: float = 0.5, seed: int = 7) -> DelayModel:
    """Fit the pipeline (mean imputation, scaling, logistic regression) on labelled orders, stored once."""
    imputed = [f"{c}_in" for c in FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return DelayModel(pipeline.fit(_stored(training.select("label", *FEATURES))), threshold)


def held_out_auc(features: DataFrame, seed: int = 7) -> float:
    """Area under the ROC curve of a model fitted on 80% of labelled orders, on the other 20%."""
    labelled = features.where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = fit_delay_model(with_history(train, train, among=True)).model
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(with_history(test, train)))


def predictive_delay_alerts(
    orders: DataFrame,
    route_dim: DataFrame,
    warehouses: DataFrame,
    scans: DataFrame,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every open order: ``order_id, route_id, warehouse_id, late_probability, alert``."""
    features = _stored(order_features(orders, route_dim, warehouses, scans))
    delivered = features.where(F.col("label").isNotNull() & ~F.col("is_open"))
    model = fit_delay_model(with_history(delivered, delivered, among=True), threshold)
    return model.score(with_history(features.where(F.col("is_open")), delivered))
