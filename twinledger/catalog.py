"""Query registry by subject. Each query takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from twinledger.plans.deliveries import audit, compare, ingest
from twinledger.plans.estimates import margins as margin_estimates
from twinledger.plans.estimates import washes as wash_estimates
from twinledger.plans.jobs import by_year, dry_run, handover, presence, runner, values
from twinledger.plans.learning import supervised, unsupervised
from twinledger.plans.repair import backfill, breaks, change_set, fixes, margins
from twinledger.plans.stats import columns as stats_columns
from twinledger.plans.stats import drift, events, extracts, fleet, keys, totals, tracing
from twinledger.plans.washes import columns as wash_columns
from twinledger.plans.washes import date_shifts, missing, outages, serials, triage
from twinledger.streaming import against_extract, deliveries, feed, overdue

Query = Callable[..., DataFrame]

SUBJECTS: dict[str, tuple[Query, ...]] = {
    "Whole jobs": (
        presence.presence_report,
        presence.presence_report_as_recorded,
        values.value_report,
        values.value_report_flags_only,
        runner.run_from_config,
        handover.named_output_run,
        dry_run.config_check,
        by_year.resumable_presence_by_year,
    ),
    "Delivered files": (
        audit.csv_file_audit,
        audit.delivery_schema_diff,
        ingest.csv_wash_ingest,
        compare.presence_per_delivery,
        compare.value_per_delivery,
    ),
    "Missing washes": (
        missing.missing_washes,
        missing.row_copy_differences,
        missing.presence_breakdown,
        missing.engine_coverage,
        missing.washes_against_stats,
        triage.missing_wash_triage,
        outages.source_outages,
        serials.key_cleanup_matches,
        serials.renumbered_engines,
    ),
    "Shifted dates": (
        date_shifts.near_date_pairs,
        date_shifts.unresolved_washes,
        date_shifts.nearest_counterpart,
        date_shifts.date_shift_profile,
        date_shifts.tolerance_sweep,
        date_shifts.wash_clusters,
        date_shifts.near_date_closure,
        date_shifts.one_to_one_matching,
    ),
    "Wash columns": (
        wash_columns.column_attribution,
        wash_columns.first_breaking_column,
        wash_columns.leave_one_out_attribution,
        wash_columns.base_family_map,
        wash_columns.code_crosswalk,
    ),
    "Statistics extracts": (
        extracts.aligned_extract,
        extracts.typed_stats_load,
        extracts.csv_round_trip,
        keys.duplicate_key_audit,
        keys.match_key_search,
        totals.control_totals,
    ),
    "Statistics events": (
        events.missing_stats_events,
        events.missing_date_gap,
        events.shared_date_events,
        events.consolidated_comparison,
        events.parameter_comparison,
        events.mismatched_rows,
        events.near_date_value_comparison,
        events.value_outage_runs,
        tracing.record_key_changes,
    ),
    "Statistics columns": (
        stats_columns.column_profile,
        stats_columns.column_match_counts,
        stats_columns.mismatched_cells,
        stats_columns.mismatch_causes,
        stats_columns.mismatch_signatures,
        tracing.knock_on_mismatches,
    ),
    "Drift of the margins": (
        drift.drift_statistics,
        drift.drift_outliers,
        drift.drift_calibration,
        drift.largest_differences,
        drift.distribution_shift,
        fleet.mismatch_segments,
        fleet.customer_scorecard,
    ),
    "Repairs": (
        backfill.backfill_merge,
        fixes.apply_stats_fixes,
        fixes.fix_impact,
        margins.merged_margins,
        change_set.stats_change_set,
        breaks.incremental_break_table,
    ),
    "Estimates": (
        wash_estimates.engine_fingerprints,
        wash_estimates.approx_key_overlap,
        wash_estimates.approx_missing_screen,
        wash_estimates.coordinated_engine_sample,
        margin_estimates.approx_drift_quantiles,
    ),
    "Learned rules": (
        supervised.learned_pair_matcher,
        supervised.missing_risk_model,
        unsupervised.unlabelled_record_linkage,
    ),
    "Streams": (
        against_extract.stream_missing_washes,
        against_extract.stream_fix_verification,
        feed.stream_presence_status,
        feed.stream_near_date_pairs,
        feed.stream_daily_balance,
        overdue.stream_overdue_washes,
        deliveries.stream_delivery_tracker,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for queries in SUBJECTS.values() for query in queries
}
