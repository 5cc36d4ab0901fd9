"""Impute missing course types and durations for live specialities.

A quarter of the labelled specialities, selected by surrogate key, is held out from training and
also scored, so that model accuracy can be evaluated from each result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.columns import all_not_null
from coursemill.functions.keys import surrogate_key
from coursemill.functions.numbers import months_to_semesters, to_number
from coursemill.functions.text import blank_to_null
from coursemill.operators.lookup import enrich
from coursemill.plans.learning.models import (
    TokenClassifier,
    TokenRegressor,
    build_feature_tokens,
)
from coursemill.sources.feeds import SPECIALITIES, SPECIALITY_SOURCE_ID
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize

# Durations outside this range of months are treated as data errors.
VALID_DURATION_RANGE_MONTHS = (1.0, 120.0)


def _split_train_predict(
    specialities: DataFrame, label: Column, features: Column
) -> tuple[DataFrame, DataFrame]:
    """Split specialities into a training set and a prediction set of held-out and unlabelled rows."""
    is_held_out = label.isNotNull() & (
        surrogate_key(SPECIALITY_SOURCE_ID, "espcod") < "4"
    )
    with_features = specialities.select(
        "espcod",
        is_held_out.alias("held_out"),
        label.alias("known"),
        features.alias("tokens"),
    )
    examples = materialize(with_features, "examples")
    is_training = all_not_null("known") & ~F.col("held_out")
    return examples.where(is_training), examples.where(~is_training)


def course_type_imputation(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Predict the course type from the name tokens, duration and ledger account."""
    specialities = RawZone(spark, raw).live(
        SPECIALITIES, "esptipo", "espdesc", "espduracao", "sgcontcodigoctb"
    )
    months = to_number("espduracao")
    features = build_feature_tokens(
        "espdesc",
        months=months,
        terms=months_to_semesters(months),
        account="sgcontcodigoctb",
    )
    train_df, predict_df = _split_train_predict(
        specialities, blank_to_null("esptipo"), features
    )
    predictions = TokenClassifier.fit(train_df, "known").likeliest(
        predict_df, "espcod", "espcod"
    )
    return enrich(predict_df, predictions, ["espcod"], even=True).selectExpr(
        "espcod", "held_out", "known AS known_type", "label AS predicted_type"
    )


def duration_imputation(spark: SparkSession, raw: RawLocation) -> DataFrame:
    """Predict the duration from the name tokens, course type, delivery mode and ledger account."""
    specialities = RawZone(spark, raw).live(
        SPECIALITIES,
        "espduracao",
        "espdesc",
        "esptipo",
        "espmodalidade",
        "sgcontcodigoctb",
    )
    months = to_number("espduracao")
    features = build_feature_tokens(
        "espdesc",
        type=blank_to_null("esptipo"),
        mode="espmodalidade",
        account="sgcontcodigoctb",
    )
    train_df, predict_df = _split_train_predict(
        specialities,
        F.when(months.between(*VALID_DURATION_RANGE_MONTHS), months),
        features,
    )
    min_months, max_months = VALID_DURATION_RANGE_MONTHS
    estimate = F.col("estimate")
    clamped = F.when(estimate < min_months, min_months).when(
        estimate > max_months, max_months
    )
    return (
        TokenRegressor.fit(train_df, "known")
        .with_estimate(predict_df)
        .select(
            "espcod",
            "held_out",
            F.col("known").alias("known_months"),
            clamped.otherwise(estimate).alias("predicted_months"),
        )
    )
