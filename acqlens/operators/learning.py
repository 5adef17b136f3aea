"""Learned models on the install base with Spark ML.

Categorical features (country, version, network, weekday) are indexed and
one-hot encoded with NULL as its own value; fitting and scoring run on the
executors and fitted models are stored and loaded back for scoring.

Every stage of a fit reads its rows anew.  They are stored first, so that the
joins and sums behind them are worked out once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from acqlens.operators import cohorts, economics, storage
from acqlens.session import fresh_folder

CATEGORICAL = ["geo_country_code", "client_version", "network_id", "weekday"]
NULL_LEVEL = "<null>"


EMPTY_LEVEL = "<empty>"


def _level(col):
    """A category as text; NULL and the empty string become levels of their
    own, since ML attributes cannot carry an empty name."""
    text = col.cast("string")
    return (F.when(text.isNull(), F.lit(NULL_LEVEL))
            .when(text == "", F.lit(EMPTY_LEVEL)).otherwise(text))


def install_features(df: DataFrame) -> DataFrame:
    """Text features with NULL as its own level, plus the install weekday."""
    return df.select(
        "*",
        *[_level(F.col(c)).alias(f"_f_{c}") for c in CATEGORICAL if c != "weekday"],
        _level(F.dayofweek("install_event_date")).alias("_f_weekday"))


def _encoder_stages(names):
    idx = [StringIndexer(inputCol=f"_f_{c}", outputCol=f"_i_{c}", handleInvalid="keep")
           for c in names]
    enc = OneHotEncoder(inputCols=[f"_i_{c}" for c in names],
                        outputCols=[f"_o_{c}" for c in names], handleInvalid="keep")
    return idx + [enc]


def _stored(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    return storage.materialize(rows, fresh_folder(rows.sparkSession, label))


def payer_training_rows(clean_installs: DataFrame, clean_revenue: DataFrame, app_id: int,
                        start, end) -> DataFrame:
    """Installs of ``app_id`` from ``start`` to ``end`` labelled 1 when their
    revenue within their own install month is above 0."""
    cohort = clean_installs.where(
        (F.col("client") == F.lit(app_id)) & F.col("user_install_id").isNotNull() &
        F.col("install_event_date").between(F.lit(start), F.lit(end)))
    daily = cohorts.daily_install_revenue(clean_revenue)
    month_rev = (daily.join(cohort.select("user_install_id", "install_event_date"),
                            "user_install_id")
                 .where(F.trunc("event_date", "month") == F.trunc("install_event_date", "month"))
                 .groupBy("user_install_id").agg(F.sum("amount").alias("_rev")))
    return (cohort.join(month_rev, "user_install_id", "left")
            .withColumn("label", F.when(F.col("_rev") > 0, 1.0).otherwise(0.0)))


def fit_payer_model(training: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression of paying on the install features and
    store it at the new ``path``."""
    stages = _encoder_stages(CATEGORICAL) + [
        VectorAssembler(inputCols=[f"_o_{c}" for c in CATEGORICAL], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=50)]
    rows, _ = _stored(install_features(training).select("label", *[f"_f_{c}" for c in CATEGORICAL]),
                      "payer-training")
    model = Pipeline(stages=stages).fit(rows)
    model.write().save(path)
    return model


def score_payers(path: str, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with the stored model, without refitting."""
    model = PipelineModel.load(path)
    scored = model.transform(install_features(rows))
    return scored.select("user_install_id", "network_id",
                         vector_to_array("probability")[1].cast(DoubleType()).alias("p_pay"))


def ltv_training_rows(clean_installs: DataFrame, clean_revenue: DataFrame, app_id: int,
                      early_days: int = 7, horizon: int = 90) -> DataFrame:
    """Per install of ``app_id``: revenue in its first ``early_days`` days
    and within ``horizon`` days since install."""
    cohort = clean_installs.where((F.col("client") == F.lit(app_id)) &
                                  F.col("user_install_id").isNotNull() &
                                  F.col("install_event_date").isNotNull())
    daily = cohorts.daily_install_revenue(clean_revenue)
    offsets = (daily.join(cohort.select("user_install_id", "install_event_date"),
                          "user_install_id")
               .withColumn("_off", cohorts.days_since_install(F.col("event_date"),
                                                             F.col("install_event_date"))))
    per = offsets.groupBy("user_install_id").agg(
        F.sum(F.when(F.col("_off") < early_days, F.col("amount"))).alias("_early"),
        F.sum(F.when(F.col("_off") < horizon, F.col("amount"))).alias("_horizon"))
    return (cohort.join(per, "user_install_id", "left")
            .select("user_install_id", "network_id", "install_event_date",
                    F.coalesce(F.col("_early"), F.lit(0)).cast(DoubleType()).alias("early_revenue"),
                    F.coalesce(F.col("_horizon"), F.lit(0)).cast(DoubleType())
                    .alias("horizon_revenue")))


def forecast_ltv(rows: DataFrame, train_start, train_end, target_start, target_end) -> DataFrame:
    """Learn horizon revenue from early revenue and network on installs from
    ``train_start`` to ``train_end`` (whose horizon has fully passed), then
    forecast per network the horizon revenue per install of the target cohort."""
    feats, _ = _stored(rows.withColumn("_f_network_id", _level(F.col("network_id"))), "ltv-rows")
    stages = _encoder_stages(["network_id"]) + [
        VectorAssembler(inputCols=["early_revenue", "_o_network_id"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="horizon_revenue", regParam=0.01)]
    train = feats.where(F.col("install_event_date").between(F.lit(train_start), F.lit(train_end)))
    model = Pipeline(stages=stages).fit(train)
    target = feats.where(F.col("install_event_date").between(F.lit(target_start),
                                                             F.lit(target_end)))
    pred = model.transform(target)
    return pred.groupBy("network_id").agg(
        F.count(F.lit(1)).cast(LongType()).alias("installs"),
        F.avg("early_revenue").alias("early_arpi"),
        F.avg("prediction").alias("forecast_arpi_90"))


def network_clusters(base: DataFrame, cfg, k: int = 3, seed: int = 11) -> DataFrame:
    """Group networks by ARPI, pay rate and install volume with k-means on
    standardised features."""
    report = economics.segment_report(base, ["network_id"], cfg)
    feats = report.select(
        F.col("segment").alias("network_id"), "installs",
        F.col("arpi").cast(DoubleType()).alias("arpi"),
        F.col("pay_rate").cast(DoubleType()).alias("pay_rate"),
        F.log1p(F.col("installs").cast(DoubleType())).alias("log_installs"))
    feats, n = _stored(feats, "network-features")
    assembler = VectorAssembler(inputCols=["arpi", "pay_rate", "log_installs"],
                                outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    return model.transform(feats).select(
        "network_id", "installs", "arpi", "pay_rate",
        F.col("cluster").cast(IntegerType()).alias("cluster"))
