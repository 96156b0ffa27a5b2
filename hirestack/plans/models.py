"""Learned and statistical models: cancellation risk and weekly demand forecast (Spark ML / DataFrames)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.sources.catalog import tables_of
from hirestack.sources.sinks import publish
from hirestack.session import checkpointed, work_dir

DECIDED = ["completed", "cancelled"]
NUMERIC_FEATURES = [
    "lead_days", "log_total", "discount_share", "fee_share", "n_lines", "n_items", "units", "cust_bookings", "cust_log_spent", "consent",
]
CATEGORICAL_FEATURES = ["source_norm", "event_dow", "tier"]


def holdout_flag(col: str = "booking_id") -> F.Column:
    """True for the fifth of bookings held out of training (hash of the id, stable across runs)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(5)) == 4


def booking_features(t) -> DataFrame:
    """One feature row per live booking, from facts known before the outcome.

    Lines are aggregated per booking before joining, so each join is one row per
    booking. Payments and deposits are left out, since they follow from the
    outcome, as are cancellation reason, cancellation time and the status itself.
    """
    b = t.bookings.where(F.col("deleted_at").isNull())
    lines = t.booking_line_items.dropDuplicates(["line_id"]).groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("equipment_id").alias("n_items"),
        F.sum("quantity").alias("units"))
    cust = t.customer_profiles.select(
        "customer_id", F.col("total_bookings").alias("cust_bookings"),
        F.log1p(F.greatest(F.col("total_spent").cast("double"), F.lit(0.0))).alias("cust_log_spent"),
        F.col("marketing_consent").cast("double").alias("consent"), F.col("loyalty_tier").alias("tier"))
    total = F.col("total_amount").cast("double")
    safe_total = F.when(total > 0, total)
    src = F.lower(F.trim("source"))
    return (
        b.join(lines, "booking_id", "left").join(cust, "customer_id", "left")
        .select(
            "booking_id", "status",
            F.datediff("event_date", F.to_date("created_at")).cast("double").alias("lead_days"),
            F.log1p(F.greatest(total, F.lit(0.0))).alias("log_total"),
            F.coalesce(F.col("discount_amount").cast("double") / safe_total, F.lit(0.0)).alias("discount_share"),
            F.coalesce(F.col("delivery_fee").cast("double") / safe_total, F.lit(0.0)).alias("fee_share"),
            F.coalesce(F.col("n_lines").cast("double"), F.lit(0.0)).alias("n_lines"),
            F.coalesce(F.col("n_items").cast("double"), F.lit(0.0)).alias("n_items"),
            F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("units"),
            F.coalesce(F.col("cust_bookings").cast("double"), F.lit(0.0)).alias("cust_bookings"),
            F.coalesce("cust_log_spent", F.lit(0.0)).alias("cust_log_spent"),
            F.coalesce("consent", F.lit(0.0)).alias("consent"),
            F.when(src.isNull() | (src == ""), "unknown").otherwise(src).alias("source_norm"),
            F.dayofweek("event_date").cast("string").alias("event_dow"),
            F.coalesce(F.col("tier"), F.lit("unknown")).alias("tier"),
        )
    )


def risk_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES],
                         handleInvalid="keep")]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES],
                        outputCols=[f"{c}_v" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    num = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="num_raw", handleInvalid="keep")
    scale = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    feats = VectorAssembler(inputCols=["num"] + [f"{c}_v" for c in CATEGORICAL_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=idx + [enc, num, scale, feats, lr])


def cancellation_risk_model(spark: SparkSession, source) -> DataFrame:
    """Train on decided bookings (cancelled = 1), report hold-out AUC, score open bookings.

    Saves the fitted pipeline and writes the hold-out area under the ROC curve
    to a metrics table. Training data is the decided bookings outside the
    hashed hold-out fifth. The feature rows are checkpointed once: every
    pipeline stage that fits, the hold-out scoring and the open scoring then
    read them instead of recomputing the four-table join, and a lost executor
    recomputes from the checkpoint rather than from the raw tables.
    """
    t = tables_of(spark, source)
    feats = checkpointed(booking_features(t))
    decided = feats.where(F.col("status").isin(*DECIDED)).withColumn(
        "label", (F.col("status") == "cancelled").cast("double")).withColumn("holdout", holdout_flag())
    train = decided.where(~F.col("holdout"))
    model = risk_pipeline().fit(train)
    model_path = work_dir(spark, "models", "cancellation_risk")
    model.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    held = model.transform(decided.where(F.col("holdout")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(held)
    metrics = spark.createDataFrame(
        [("cancellation_risk", "holdout_auc", float(auc), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "model string, metric string, value double, computed_at timestamp")
    metrics.write.mode("append").parquet(work_dir(spark, "metrics", "model_metrics"))
    open_b = feats.where(~F.col("status").isin(*DECIDED))
    scored = model.transform(open_b).select(
        "booking_id", vector_to_array("probability")[1].alias("cancel_probability"))
    return publish(scored, "derived", "cancellation_scores")


def holdout_auc(spark: SparkSession) -> float | None:
    """The latest hold-out AUC written by ``cancellation_risk_model``."""
    m = spark.read.parquet(work_dir(spark, "metrics", "model_metrics")).where(
        F.col("model") == "cancellation_risk").orderBy(F.col("computed_at").desc()).limit(1).collect()
    return m[0].value if m else None


# --------------------------------------------------------------------------- demand forecast

HORIZON_WEEKS = 4
WINDOW_WEEKS = 8


def weekly_counts(t) -> DataFrame:
    """Live, not-cancelled bookings per region and ISO week (Monday start)."""
    b = t.bookings.where(F.col("deleted_at").isNull() & (F.col("status") != "cancelled"))
    return b.groupBy("region_id", F.date_trunc("week", "event_date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("bookings"))


def moving_average_forecast(counts: DataFrame, cutoff: dt.date, window: int = WINDOW_WEEKS,
                            horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Mean weekly count over the ``window`` weeks up to ``cutoff`` (zeros included), for ``horizon`` weeks.

    Regions are those with history up to the cutoff. Weeks are generated per
    region with ``sequence``; the counts are joined, never crossed.
    """
    start = cutoff - dt.timedelta(weeks=window - 1)
    hist = counts.where(F.col("week_start") <= F.lit(cutoff))
    regions = hist.select("region_id").distinct()
    recent = counts.where(F.col("week_start").between(F.lit(start), F.lit(cutoff)))
    level = recent.groupBy("region_id").agg((F.sum("bookings") / F.lit(window)).alias("level"))
    ahead = regions.select("region_id", F.explode(F.sequence(
        F.lit(cutoff + dt.timedelta(weeks=1)), F.lit(cutoff + dt.timedelta(weeks=horizon)),
        F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    level = level.withColumnRenamed("region_id", "level_region")
    return ahead.join(level, ahead["region_id"].eqNullSafe(level["level_region"]), "left").select(
        "region_id", "week_start", F.greatest(F.coalesce("level", F.lit(0.0)), F.lit(0.0)).cast("double").alias("forecast"))


def weekly_demand_forecast(spark: SparkSession, source, cutoff: dt.date | None = None) -> DataFrame:
    """Bookings per region for the four weeks after ``cutoff`` (a day of its last week).

    By default that is the last week that ended before the newest booking was made: later weeks are still being booked.

    The same method fitted four weeks earlier is scored against the last four
    actual weeks; that mean absolute error goes to the metrics table.
    """
    t = tables_of(spark, source)
    counts = weekly_counts(t)
    if cutoff is None:
        cutoff = t.bookings.agg(F.date_sub(F.date_trunc("week", F.max("created_at")).cast("date"), 7)).first()[0]
    if cutoff is None:
        return spark.createDataFrame([], "region_id bigint, week_start date, forecast double")
    cutoff = cutoff - dt.timedelta(days=cutoff.weekday())
    back = moving_average_forecast(counts, cutoff - dt.timedelta(weeks=HORIZON_WEEKS))
    actual = counts.where(F.col("week_start") > F.lit(cutoff - dt.timedelta(weeks=HORIZON_WEEKS)))
    actual = actual.toDF(*(f"actual_{c}" for c in actual.columns))
    same = back["region_id"].eqNullSafe(actual["actual_region_id"]) & (back["week_start"] == actual["actual_week_start"])
    err = back.join(actual, same, "left").agg(
        F.avg(F.abs(F.col("forecast") - F.coalesce(F.col("actual_bookings"), F.lit(0)))).alias("mae"),
        F.count(F.lit(1)).alias("points"))
    err.select(F.lit("weekly_demand_forecast").alias("model"), F.lit("backtest_mae").alias("metric"),
               F.col("mae").alias("value"), F.current_timestamp().alias("computed_at")).write.mode(
        "append").parquet(work_dir(spark, "metrics", "model_metrics"))
    return publish(moving_average_forecast(counts, cutoff), "derived", "weekly_forecast")
