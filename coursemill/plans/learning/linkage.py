"""Link the second source's offers to the first source's specialities using learned match weights.

Records that agree on all compared fields are first grouped into one profile. The second source's
types, shifts and modes have low cardinality, so each name has few profiles on that side, and
candidate pairs grow linearly rather than quadratically with the record count, even for common names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.text import trim_to_null, words
from coursemill.operators.lookup import enrich
from coursemill.operators.similarity import find_edit_distance_pairs
from coursemill.operators.stack import union_by_name
from coursemill.plans.dimensions.course import DIMENSION_COLUMN_MAP
from coursemill.plans.dimensions.offer import offer_pairs
from coursemill.plans.learning.match_model import MatchModel, compute_chance_agreement
from coursemill.plans.learning.terms import extract_name_terms
from coursemill.sources.code_maps import CodeMaps
from coursemill.sources.feeds import SPECIALITIES, is_delete
from coursemill.sources.raw_zone import RawLocation, RawZone
from coursemill.workspace import materialize, materialize_all

# Fields compared in addition to the name.
COMPARED_FIELDS = ("type", "shift", "mode")

logger = logging.getLogger(__name__)


def learned_cross_source_linkage(
    spark: SparkSession, raw: RawLocation, min_probability: float = 0.5
) -> DataFrame:
    """Match each live second-source offer to its most probable live speciality.

    Every speciality whose name is within edit distance 2 of the offer's is scored. ``is_link`` is
    true if the best match meets ``min_probability``. ``equal_candidates`` counts the specialities
    identical to that match on every compared field, usually the same course at other campuses; the
    lowest ``espcod`` is returned.
    """
    zone = RawZone(spark, raw)
    live_offers = offer_pairs(zone).where(~is_delete())
    specialities = zone.live(
        SPECIALITIES, "espdesc", "esptipo", "espturno", "espmodalidade"
    )
    offers, profiles = materialize_all(
        offers=_build_match_profiles(
            live_offers, zone.codes, "cd_curso", "cd_tipo_oferta"
        ),
        profiles=_build_match_profiles(
            specialities.withColumnsRenamed(DIMENSION_COLUMN_MAP),
            zone.codes,
            "cd_curso",
        )
        .groupBy(F.col("profile").alias("theirs"))
        .agg(F.min("cd_curso").alias("espcod"), F.count("*").alias("equal_candidates")),
    )
    candidates = materialize(_generate_candidate_pairs(offers, profiles), "candidates")
    chance_agreement = compute_chance_agreement(
        offers.select("profile.*").drop("name"),
        profiles.select("theirs.*").drop("name"),
    )
    model = MatchModel.fit(candidates, chance_agreement)
    logger.info("Learned %s", model)

    match_weight = model.weight()
    sort_key = F.struct(
        (-match_weight).alias("doubt"), "distance", "espcod", "equal_candidates"
    )
    best_matches = candidates.groupBy("profile").agg(F.min(sort_key).alias("best"))
    probability = 1 / (1 + F.pow(2.0, "best.doubt"))
    return enrich(offers, best_matches, ["profile"]).select(
        F.col("cd_curso").alias("ecur_cd"),
        F.col("cd_tipo_oferta").alias("tpof_cd"),
        "best.espcod",
        "best.equal_candidates",
        F.col("best.distance").alias("name_distance"),
        (-F.col("best.doubt")).alias("match_weight"),
        probability.alias("match_probability"),
        F.coalesce(probability >= min_probability, F.lit(False)).alias("is_link"),
    )


def _build_match_profiles(
    courses: DataFrame, code_maps: CodeMaps, *keys: str
) -> DataFrame:
    """Return each dimension row's keys and a struct of compared fields, normalised across sources."""
    profile = F.struct(
        trim_to_null(F.array_join(extract_name_terms("ds_curso"), " ")).alias("name"),
        trim_to_null(F.array_join(words("ds_tipo_curso"), " ")).alias("type"),
        "shift",
        "mode",
    )
    standardised = code_maps.standardise(
        courses, shift="ds_turno", mode="ds_modalidade"
    )
    return standardised.select(*keys, profile.alias("profile"))


def _generate_candidate_pairs(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return profile pairs with identical or similar names, with one agreement column per field.

    In ``pairs``, each offer contributes a weight of 1 per candidate name, distributed across that
    name's profiles. Otherwise a few common names would dominate model training.
    """
    offer_profiles = (
        offers.groupBy("profile").count().withColumn("text", F.col("profile.name"))
    )
    speciality_profiles = profiles.withColumn("other", F.col("theirs.name"))
    name_counts = speciality_profiles.groupBy("other").agg(
        F.sum("equal_candidates").alias("namesakes")
    )

    offer_names = offer_profiles.select("text").distinct()
    speciality_names = speciality_profiles.select("other")
    exact_pairs = offer_names.withColumns(
        {"other": F.col("text"), "distance": F.lit(0)}
    )
    name_pairs = union_by_name(
        [exact_pairs, _find_similar_names(offer_names, speciality_names)]
    )
    name_matches = enrich(
        offer_profiles,
        enrich(name_pairs, name_counts, ["other"], "inner"),
        ["text"],
        "inner",
    )
    return enrich(name_matches, speciality_profiles, ["other"], "inner").select(
        "profile",
        "espcod",
        "equal_candidates",
        "distance",
        *(
            F.expr(f"profile.{name} = theirs.{name} AS {name}")
            for name in COMPARED_FIELDS
        ),
        (F.col("count") * F.col("equal_candidates") / F.col("namesakes")).alias(
            "pairs"
        ),
    )


def _find_similar_names(names: DataFrame, reference_names: DataFrame) -> DataFrame:
    """Find reference names within edit distance 2 of each name, scoring a transposition as one edit."""
    is_transposition = F.expr(
        "sort_array(split(text, '')) = sort_array(split(other, ''))"
    )
    adjusted_distance = F.when(is_transposition, 1).otherwise(F.col("distance"))
    return find_edit_distance_pairs(names, reference_names).withColumn(
        "distance", adjusted_distance
    )
