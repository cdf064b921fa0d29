"""Learned and projected figures: follow-up prediction and revenue forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.columns import canonical_payment, completed_years, weekday_index
from chairside.plans.reports import LAST_BUSINESS_DAY, visits_with_details
from chairside.session import new_workspace
from chairside.sources.extracts import ClinicSource

CATEGORICAL = ("diagnose", "treatment", "payment", "complaint")
NUMERIC = ("cost_k", "age", "weekday")


def follow_up_examples(visits: DataFrame, details: DataFrame, patients: DataFrame) -> DataFrame:
    """One example per visit with a detail: features from visit, detail and patient; label."""
    j = visits_with_details(visits, details).join(
        patients.select("patient_id", "complaint", "date_of_birth"), "patient_id", "left"
    )
    return j.select(
        "visit_id",
        F.col("follow_up_required").cast("double").alias("label"),
        F.coalesce("diagnose", F.lit("(none)")).alias("diagnose"),
        F.coalesce("treatment", F.lit("(none)")).alias("treatment"),
        canonical_payment("payment_method").alias("payment"),
        F.coalesce("complaint", F.lit("(none)")).alias("complaint"),
        F.coalesce(F.col("cost") / 1000.0, F.lit(0.0)).alias("cost_k"),
        F.coalesce(completed_years("date_of_birth", "visit_date").cast("double"), F.lit(40.0)).alias("age"),
        weekday_index("visit_date").cast("double").alias("weekday"),
    )


def is_holdout(visit_id: F.Column) -> F.Column:
    """Held-out examples: visit ids divisible by ten (never used for training)."""
    return visit_id % 10 == 0


def follow_up_pipeline(buckets: int = 1 << 12) -> Pipeline:
    """Logistic regression; text columns are hashed, so free text needs no dictionary of its values."""
    text = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="text_features", numFeatures=buckets)
    vec = VectorAssembler(inputCols=["text_features", *NUMERIC], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[text, vec, lr])


def train_and_score(examples: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on the training examples, store the model, score the holdout: (visit_id, p_follow_up)."""
    train = examples.where(~is_holdout(F.col("visit_id")))
    holdout = examples.where(is_holdout(F.col("visit_id")))
    model = follow_up_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    scored = model.transform(holdout)
    p = F.element_at(vector_to_array("probability"), 2)
    return scored.select("visit_id", p.alias("p_follow_up"))


def area_under_roc(scored: DataFrame, labels: DataFrame) -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    j = scored.join(labels.select("visit_id", "label"), "visit_id")
    return BinaryClassificationEvaluator(rawPredictionCol="p_follow_up", labelCol="label").evaluate(j)


def follow_up_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on non-holdout visits of the latest copies, store the model, score the holdout."""
    src = ClinicSource(spark, source_dir)
    examples = follow_up_examples(src.current("visits"), src.current("visit_details"), src.current("patients"))
    return train_and_score(examples, f"{new_workspace(spark, 'model')}/follow_up")


def daily_revenue_forecast(visits: DataFrame, last_day: dt.date, horizon_days: int = 28, fading: float = 0.85) -> DataFrame:
    """Per dentist and future day: the mean revenue of the same weekday over all past weeks.

    Each week counts ``fading`` times as much as the week after it. Weighted sums are divided by the
    weights of all weeks since the first visit, so days without visits count as zero without a
    calendar-by-dentist grid. Future days come from a per-dentist date sequence, not a join.
    """
    past = visits.where(F.col("dentist_id").isNotNull() & (F.col("visit_date") <= F.lit(last_day)))
    week = F.floor(F.datediff(F.lit(last_day), "visit_date") / 7)
    weeks = (past.agg(F.max(week)).first()[0] or 0) + 1
    weights = sum(fading**k for k in range(int(weeks)))
    by_weekday = past.groupBy("dentist_id", weekday_index("visit_date").alias("weekday")).agg(
        (F.coalesce(F.sum(F.col("cost") * F.pow(F.lit(fading), week)), F.lit(0.0)) / weights).alias("revenue_forecast"),
        F.count(F.lit(1)).alias("basis_visits"),
    )
    dentists = visits.where(F.col("dentist_id").isNotNull()).select("dentist_id").distinct()
    start, end = last_day + dt.timedelta(days=1), last_day + dt.timedelta(days=horizon_days)
    future = dentists.select("dentist_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("forecast_date"))
    future = future.withColumn("weekday", weekday_index("forecast_date"))
    out = future.join(by_weekday, ["dentist_id", "weekday"], "left")
    return out.select(
        "dentist_id", "forecast_date",
        F.coalesce("revenue_forecast", F.lit(0.0)).alias("revenue_forecast"),
        F.coalesce("basis_visits", F.lit(0)).cast("bigint").alias("basis_visits"),
    )


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four weeks of daily revenue per dentist after the last complete business day."""
    return daily_revenue_forecast(ClinicSource(spark, source_dir).current("visits"), LAST_BUSINESS_DAY)
