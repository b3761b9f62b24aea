"""Models over inspection histories, trained with Spark ML.

Features for an inspection come only from that restaurant's inspections up
to and including it (running windows at inspection grain, bounded per
restaurant by the span of history an extract holds). The label is a fact
about the restaurant's next inspection. Quality is measured on examples after
a cut date, with the model trained only on examples before it; the model
used for the returned scores is then fitted on every example.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectlake.operators.extracts import inspections, latest_inspected
from inspectlake.plans.timelines import day_number
from inspectlake.schema import INSPECTION_KEY
from inspectlake.sources.tables import read_citations

log = logging.getLogger("inspectlake.models")

FEATURES = [
    "closed_now", "score_now", "score_missing", "critical_now", "violations_now",
    "prior_inspections", "prior_closures", "mean_score", "mean_critical", "days_since_previous",
]
HOLDOUT_SHARE = 0.2


def inspection_features(citations: DataFrame) -> DataFrame:
    """One row per inspection: history features, and the next inspection's outcome."""
    per = inspections(latest_inspected(citations))
    order = Window.partitionBy("camis").orderBy(F.col("inspection_date"), F.col("inspection_type").asc_nulls_first())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    closed = F.col("closed").cast("double")
    features = per.select(
        *INSPECTION_KEY,
        closed.alias("closed_now"),
        F.coalesce("score", F.lit(0.0)).alias("score_now"),
        F.col("score").isNull().cast("double").alias("score_missing"),
        F.col("critical").cast("double").alias("critical_now"),
        F.col("violations").cast("double").alias("violations_now"),
        (F.count(F.lit(1)).over(upto) - 1).cast("double").alias("prior_inspections"),
        (F.sum(closed).over(upto) - closed).alias("prior_closures"),
        F.coalesce(F.avg("score").over(upto), F.lit(0.0)).alias("mean_score"),
        F.avg(F.col("critical").cast("double")).over(upto).alias("mean_critical"),
        F.coalesce(
            (day_number() - F.lag(day_number()).over(order)).cast("double"), F.lit(0.0)
        ).alias("days_since_previous"),
        F.lead(closed).over(order).alias("next_closed"),
        F.lead("score").over(order).alias("next_score"),
        F.lead("inspection_date").over(order).alias("next_date"),
    )
    return features


def _cut_date(examples: DataFrame):
    """Scalar: the date before which (1 - HOLDOUT_SHARE) of labelled examples fall."""
    return examples.select(F.percentile_approx("next_date", 1 - HOLDOUT_SHARE, 1000)).scalar()


def _split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = _cut_date(examples)
    train = examples.where(F.col("next_date") < cut)
    test = examples.where(F.col("inspection_date") >= cut)
    return train, test


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")


def closure_risk_model(citations: DataFrame) -> tuple[DataFrame, float]:
    """Per restaurant, the probability its next inspection ends in closure; and the held-out AUC."""
    feats = inspection_features(citations).cache()
    examples = feats.where(F.col("next_closed").isNotNull()).withColumnRenamed("next_closed", "label")

    def pipeline() -> Pipeline:
        return Pipeline(stages=[_assembler(), LogisticRegression(maxIter=50, regParam=0.01)])

    train, test = _split(examples)
    held_out = pipeline().fit(train).transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held_out)
    log.warning("closure risk model: held-out area under the ROC curve %.3f", auc)
    model = pipeline().fit(examples)
    last = feats.where(F.col("next_date").isNull() & F.col("next_closed").isNull())
    scored = model.transform(last)
    return scored.select("camis", vector_to_array("probability").getItem(1).alias("probability")), auc


def score_forecast(citations: DataFrame) -> tuple[DataFrame, float, float]:
    """Per restaurant, the forecast score of its next inspection; held-out RMSE of model and of last score."""
    feats = inspection_features(citations).where(F.col("score_missing") == 0).cache()
    scored_order = Window.partitionBy("camis").orderBy(
        F.col("inspection_date"), F.col("inspection_type").asc_nulls_first()
    )
    feats = feats.withColumn("next_scored", F.lead("score_now").over(scored_order)).withColumn(
        "next_scored_date", F.lead("inspection_date").over(scored_order)
    )
    examples = feats.where(F.col("next_scored").isNotNull()).select(
        *INSPECTION_KEY, *FEATURES, F.col("next_scored").alias("label"), F.col("next_scored_date").alias("next_date")
    )

    def pipeline() -> Pipeline:
        return Pipeline(stages=[_assembler(), LinearRegression(maxIter=50, regParam=0.1)])

    train, test = _split(examples)
    held_out = pipeline().fit(train).transform(test)
    rmse = RegressionEvaluator(metricName="rmse").evaluate(held_out)
    baseline = RegressionEvaluator(metricName="rmse", predictionCol="score_now").evaluate(held_out)
    log.warning("score forecast: held-out RMSE %.3f, repeating the last score %.3f", rmse, baseline)
    model = pipeline().fit(examples)
    last = feats.where(F.col("next_scored").isNull())
    forecast = model.transform(last).select(
        "camis",
        F.col("inspection_date").alias("last_inspection"),
        F.col("score_now").alias("last_score"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_score"),
    )
    return forecast, rmse, baseline


def closure_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return closure_risk_model(read_citations(spark, data_dir))[0]


def score_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_forecast(read_citations(spark, data_dir))[0]
