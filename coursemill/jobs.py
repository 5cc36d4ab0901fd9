"""Registry of jobs that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from coursemill.plans.dimensions import course, customer, entities, offer, shared, unit
from coursemill.plans.history import (
    coordinators,
    edits,
    late_lookups,
    snapshots,
    versions,
)
from coursemill.plans.ingest import cleansing, compaction, enrichment, landing
from coursemill.plans.learning import imputation, linkage, shifts, subjects
from coursemill.plans.loads import (
    backfill,
    batch,
    facts,
    gate,
    refresh,
    republish,
    restatement,
    upsert,
)
from coursemill.plans.matching import lineage, names, registry
from coursemill.plans.monitoring import arrivals, completeness, drift, sketches
from coursemill.plans.quality import (
    codes,
    durations,
    keys,
    offers,
    reconciliation,
    sequences,
    sheet,
)
from coursemill.plans.reports import activity, catalogue, movement
from coursemill.streaming import coordinators as coordinator_streams
from coursemill.streaming import counts, courses, mappings
from coursemill.streaming import offers as offer_streams

# A job takes a SparkSession, an input path and job-specific options.
Job = Callable[..., DataFrame | None]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        course.course_dim_full_build,
        offer.offer_dim_build,
        shared.course_dim_all_sources,
        unit.unit_dim_build,
        unit.null_safe_surrogate_keys,
        customer.entity_build_from_definition,
        entities.load_course_entity,
        batch.load_course_batch,
        batch.course_dim_batch_build,
        batch.batch_validation_report,
        backfill.backfill_course_dimension,
        upsert.merge_course_batch,
        upsert.course_dim_upsert,
        republish.publish_landing_days,
        republish.course_dim_republish,
        gate.course_dim_gated_publish,
        refresh.offer_dim_incremental_refresh,
        facts.offer_fact_load,
        restatement.publish_coded_changes,
        restatement.apply_dictionary_release,
        landing.land_feed,
        landing.read_feed,
        landing.landing_folder_scan,
        compaction.most_recent_records,
        compaction.change_log_compaction,
        cleansing.cleanse_and_conform,
        cleansing.code_mapping_with_defaults,
        cleansing.multi_format_change_times,
        enrichment.guarded_lookup_enrichment,
        versions.course_dim_type2_history,
        versions.merge_assignment_batch,
        versions.course_assignment_type2_merge,
        snapshots.course_dim_as_of,
        snapshots.course_snapshot_diff,
        coordinators.coordinator_at_change_time,
        coordinators.coordinator_timeline,
        coordinators.coordinator_change_propagation,
        edits.attribute_change_log,
        edits.edit_sessions,
        late_lookups.late_lookup_repair,
        keys.duplicate_key_report,
        keys.lookup_miss_report,
        keys.padded_key_suggestions,
        keys.join_fanout_audit,
        offers.offer_dropped_courses,
        offers.latest_tie_audit,
        codes.unmapped_codes_report,
        codes.mapping_disagreements,
        sheet.stale_mapping_rows,
        sequences.change_sequence_anomalies,
        reconciliation.build_reconciliation,
        durations.duration_outliers,
        arrivals.late_arrival_report,
        arrivals.landing_volume_anomalies,
        completeness.feed_completeness_report,
        drift.code_distribution_drift,
        sketches.approx_distinct_profile,
        sketches.approx_landing_lag_quantiles,
        sketches.approx_hot_keys,
        sketches.approx_rolling_changed_keys,
        catalogue.catalogue_cube,
        catalogue.busiest_coordinators,
        catalogue.migration_progress,
        catalogue.audit_sample,
        movement.monthly_catalogue_movement,
        activity.offer_activity_summary,
        names.cross_source_name_match,
        names.cross_source_fuzzy_match,
        names.duplicate_coordinator_groups,
        registry.registry_golden_record,
        lineage.course_family_components,
        lineage.course_successor_chains,
        imputation.course_type_imputation,
        imputation.duration_imputation,
        shifts.suggest_shift_codes,
        subjects.course_subject_clusters,
        linkage.learned_cross_source_linkage,
        courses.stream_course_dim_build,
        courses.stream_current_upsert,
        coordinator_streams.stream_coordinator_lookup,
        counts.stream_change_windows,
        counts.stream_quality_monitor,
        mappings.stream_mapping_join,
        offer_streams.stream_deduplicate_changes,
        offer_streams.stream_offer_discovery,
    )
}
