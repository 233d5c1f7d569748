"""Sale-price prediction from property attributes with Spark ML.

A linear model on the log of the price, with the area, the region and
property type (one-hot, spelling normalised) and the suburb's median price per
m² in the training rows as features.  Rows are split into training and
held-out sets by a hash of ``sale_id``, so the split does not depend on
partitioning and repeated rows of one sale stay on one side.  Training rows
are clean sales with a positive price and a plausible price per m²; every
clean, positively priced held-out row is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erfwise.operators.sales import clean_sales

#: Training keeps rows whose price per m² lies in this band (rand per m²) by default.
PLAUSIBLE_RATE = (1_000.0, 100_000.0)


@dataclass
class PriceModel:
    model: PipelineModel
    suburb_rates: DataFrame
    predictions: DataFrame
    metrics: DataFrame


def _features(df: DataFrame, suburb_rates: DataFrame, fallback: float) -> DataFrame:
    norm = lambda c: F.coalesce(F.initcap(F.trim(F.col(c))), F.lit("Unknown"))
    keyed = df.select("*", norm("region").alias("_region"), norm("property_type").alias("_type"),
                      norm("suburb").alias("_suburb"))
    joined = keyed.join(suburb_rates, "_suburb", "left")
    rate = F.coalesce(F.col("_rate"), F.lit(fallback))
    return joined.select("*", F.log(F.col("sq_meters").cast("double")).alias("_log_area"),
                         F.log(rate).alias("_log_rate"))


def train_price_model(raw: DataFrame, holdout_pct: int = 20, seed: int = 7,
                      plausible_rate: tuple[float, float] = PLAUSIBLE_RATE) -> PriceModel:
    """Fit on the training split and score the held-out split.

    Only rows whose price per m² lies within ``plausible_rate`` are learned from.
    ``metrics`` has one row: training and held-out row counts, RMSE and R² of
    log price, median absolute percentage error, and the RMSE of always
    predicting the training mean (a baseline the model must beat).
    """
    clean = clean_sales(raw).where(F.col("price_zar") > 0)
    bucket = F.pmod(F.xxhash64(F.col("sale_id"), F.lit(seed)), F.lit(100))
    labelled = clean.select("*", (bucket < holdout_pct).alias("_holdout"),
                            F.log(F.col("price_zar").cast("double")).alias("label"))
    train = labelled.where(~F.col("_holdout") & F.col("price_per_sqm").between(*plausible_rate))
    test = labelled.where(F.col("_holdout"))

    norm_suburb = F.coalesce(F.initcap(F.trim(F.col("suburb"))), F.lit("Unknown"))
    suburb_rates = train.groupBy(norm_suburb.alias("_suburb")).agg(
        F.percentile_approx("price_per_sqm", 0.5, 1000).alias("_rate"))
    fallback = train.agg(F.percentile_approx("price_per_sqm", 0.5, 1000)).first()[0]
    if not fallback:
        raise ValueError("there are no plausible sales to learn prices from")

    stages = [
        StringIndexer(inputCols=["_region", "_type"], outputCols=["_region_i", "_type_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_region_i", "_type_i"], outputCols=["_region_v", "_type_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["_log_area", "_log_rate", "_region_v", "_type_v"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(_features(train, suburb_rates, fallback))
    scored = model.transform(_features(test, suburb_rates, fallback))
    predictions = scored.select(
        *[c for c in clean.columns], F.exp("prediction").alias("predicted_price"))

    mean_label = train.agg(F.avg("label")).first()[0]
    err = F.col("prediction") - F.col("label")
    pct_err = F.abs(F.exp("prediction") - F.col("price_zar")) / F.col("price_zar")
    metrics = scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse_log"),
        (1 - F.sum(err * err) / F.sum((F.col("label") - F.lit(mean_label)) ** 2)).alias("r2_log"),
        F.percentile_approx(pct_err, 0.5, 1000).alias("median_abs_pct_error"),
        F.sqrt(F.avg((F.col("label") - F.lit(mean_label)) ** 2)).alias("baseline_rmse_log"),
    )
    train_rows = train.count()
    metrics = metrics.select(F.lit(train_rows).cast("bigint").alias("train_rows"),
                             "holdout_rows", "rmse_log", "r2_log",
                             "median_abs_pct_error", "baseline_rmse_log")
    return PriceModel(model, suburb_rates, predictions, metrics)
