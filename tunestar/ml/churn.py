"""Churn model: which users will cancel, from their behaviour before it.

The label is whether a user reached 'Cancellation Confirmation'.  Features
come only from rows before the user's first 'Cancel' or 'Cancellation
Confirmation' row and never from those pages or 'Cancelled' auth rows, so the
model cannot see the cancellation itself.  Users are split by a hash of their
id (about 80% train, 20% held out), the model is fitted on training users
only, saved, and scores every user.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.ml.features import feature_columns, user_profiles

CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")


def churn_labels(events: DataFrame) -> DataFrame:
    known = events.where(F.col("userId").isNotNull())
    return known.groupBy(F.col("userId").alias("user_id")).agg(
        F.max((F.col("page") == "Cancellation Confirmation").cast("int")).alias("label")
    )


def pre_churn_events(events: DataFrame) -> DataFrame:
    """Rows strictly before each user's first cancellation row, without
    cancellation pages or cancelled-auth rows."""
    known = events.where(F.col("userId").isNotNull())
    cutoff = (
        known.where(F.col("page").isin(*CANCEL_PAGES))
        .groupBy("userId")
        .agg(F.min("ts").alias("_cutoff"))
    )
    return (
        known.join(cutoff, "userId", "left")
        .where(F.col("_cutoff").isNull() | (F.col("ts") < F.col("_cutoff")))
        .where(~F.col("page").isin(*CANCEL_PAGES) & (F.coalesce(F.col("auth"), F.lit("")) != "Cancelled"))
        .drop("_cutoff")
    )


def holdout_flag(user_id: F.Column, share_percent: int = 20, seed: int = 7) -> F.Column:
    """A stable pseudo-random split: about `share_percent`% of users held out."""
    return F.pmod(F.xxhash64(user_id, F.lit(seed)), F.lit(100)) < share_percent


def churn_dataset(events: DataFrame) -> DataFrame:
    labels = churn_labels(events)
    profiles = user_profiles(pre_churn_events(events))
    data = labels.join(profiles, "user_id", "left").na.fill(0.0)
    return data.withColumn("is_holdout", holdout_flag(F.col("user_id")))


def fit_churn_model(train: DataFrame, features: list[str], seed: int = 11) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=3, maxIter=40, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def churn_scores(events: DataFrame, model_path: str) -> DataFrame:
    """Train on training users, save the fitted model to `model_path`, and
    score every user: user_id, label, is_holdout, churn_score."""
    data = churn_dataset(events)
    features = [c for c in feature_columns(data) if c not in ("label", "is_holdout")]
    train = data.where(~F.col("is_holdout"))
    model = fit_churn_model(train, features)
    model.write().save(model_path)
    scored = model.transform(data)
    return scored.select(
        F.col("user_id").cast("int"),
        F.col("label").cast("int"),
        "is_holdout",
        vector_to_array("probability")[1].alias("churn_score"),
    )
