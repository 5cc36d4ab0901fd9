"""Suggest dictionary entries for unmapped shift codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators.lookup import enrich
from coursemill.plans.learning.models import TokenClassifier, build_feature_tokens
from coursemill.sinks.folders import write_new
from coursemill.sources.code_maps import CodeMaps, is_unmapped, get_standard_column
from coursemill.sources.feeds import SPECIALITIES
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize, new_scratch_path


def suggest_shift_codes(
    spark: SparkSession,
    raw: RawLocation,
    output: str | None = None,
    codes: CodeMaps | None = None,
) -> DataFrame:
    """Predict a standard shift for each unmapped code and write the suggestions to a new folder.

    A classifier is trained on active specialities with a mapped code, using display names and
    delivery modes as features. Each unmapped code gets the shift with the highest mean
    probability over the specialities that use it. The code dictionaries are not modified;
    pass ``codes`` to test a draft version.
    """
    zone = RawZone(spark, raw)
    active_df = zone.live(SPECIALITIES, "espturno", "espdescexibicao", "espmodalidade")
    feature_tokens = build_feature_tokens("espdescexibicao", mode="espmodalidade")
    features_df = active_df.select("espcod", "espturno", feature_tokens.alias("tokens"))
    examples_df = materialize(
        (codes or zone.codes).standardise(features_df, "espturno"), "examples"
    )

    classifier = TokenClassifier.fit(examples_df, get_standard_column("espturno"))
    unmapped_df = examples_df.where(is_unmapped("espturno"))
    predictions_df = classifier.likeliest(unmapped_df, "espcod", "espturno")
    suggestions_df = enrich(
        unmapped_df.groupBy("espturno").count(), predictions_df, ["espturno"]
    ).selectExpr(
        "espturno AS raw_code",
        "count AS speciality_count",
        "label AS suggested_code",
        "chance AS confidence",
    )
    return write_new(
        suggestions_df, output or new_scratch_path(spark, "shift-proposals")
    )
