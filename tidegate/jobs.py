"""Registry of data directory jobs, by subject. Each takes `(spark, data_dir)` and options."""

from tidegate.plans.audience import automation, rollups, sessions
from tidegate.plans.consumers import lag, latency, rewinds
from tidegate.plans.dead_letters import archive, clusters, monitor, reasons, recovery
from tidegate.plans.gating import outcomes, reject_rates
from tidegate.plans.lake import audits, history, time_travel
from tidegate.plans.models import durations, reject_risk, volume
from tidegate.plans.monitoring import availability, dashboard, health, job_metrics
from tidegate.plans.payloads import conformance, reading
from tidegate.plans.upkeep import (
    compaction,
    evolution,
    merges,
    nightly,
    retention,
    rollback,
)
from tidegate.plans.windowing import (
    backfill,
    idle_partitions,
    reconciliation,
    watermarks,
)
from tidegate.streaming import (
    controller,
    late_cutoff,
    quality_job,
    rate_alerts,
    raw_ingest,
    redeliveries,
    resume,
    running_counts,
    side_outputs,
    visits,
)

JOBS_BY_SUBJECT = {
    "Streaming": (
        quality_job.quality_window_stream,
        controller.controller_start,
        quality_job.stream_progress_log,
        side_outputs.dead_letter_stream,
        side_outputs.stream_gate_metrics,
        raw_ingest.raw_events_ingest,
        resume.resume_from_committed_offsets,
        late_cutoff.stream_late_drop_windows,
        running_counts.stream_window_upsert,
        running_counts.approx_window_users,
        redeliveries.stream_dedup_events,
        redeliveries.stream_dlq_resend_join,
        rate_alerts.stream_reject_rate_alerts,
        visits.stream_user_sessions,
    ),
    "Payloads": (
        reading.parse_events,
        reading.parse_failure_causes,
        reading.utf8_repair,
        reading.serialize_valid_events,
        conformance.strict_schema_violations,
        conformance.payload_schema_drift,
        conformance.defect_profile,
        conformance.duplicate_delivery_audit,
        conformance.extra_key_profile,
    ),
    "Gates": (
        outcomes.gate_outcomes,
        outcomes.typed_event_gates,
        outcomes.gate_summary,
        outcomes.gate_failure_matrix,
        outcomes.custom_gate_chain,
        reject_rates.reject_rate_by_segment,
        reject_rates.reject_rate_incidents,
    ),
    "Windows and watermarks": (
        backfill.window_counts,
        backfill.quality_window_backfill,
        backfill.ungated_window_counts,
        backfill.late_event_correction,
        watermarks.late_event_audit,
        watermarks.ingest_reconciliation,
        reconciliation.aggregate_source_reconciliation,
        watermarks.watermark_delay_sweep,
        watermarks.watermark_poison_audit,
        watermarks.approx_lateness_quantiles,
        idle_partitions.idle_partition_spells,
    ),
    "Dead letters": (
        monitor.dlq_monitor,
        monitor.dlq_rate_by_lag_hourly,
        monitor.dlq_rate_by_throughput,
        reasons.dlq_reason_counts,
        reasons.dlq_reason_share_hourly,
        reasons.dlq_latest_sample,
        reasons.dlq_stratified_sample,
        archive.dlq_archive_load,
        recovery.dlq_repair_replay,
        recovery.dlq_recovery_audit,
        clusters.dlq_failure_clusters,
    ),
    "Consumers": (
        lag.topic_offset_bounds,
        lag.partition_lag,
        lag.consumer_lag_series,
        latency.commit_latency,
        rewinds.offset_rewinds,
    ),
    "Monitoring": (
        health.daily_health_report,
        dashboard.dashboard_refresh,
        job_metrics.events_per_second,
        job_metrics.job_metrics_latest,
        job_metrics.checkpoint_duration_series,
        job_metrics.checkpoint_stats,
        availability.job_outages,
    ),
    "Table history and audits": (
        time_travel.time_travel_report,
        time_travel.table_as_of_read,
        time_travel.snapshot_changes,
        history.snapshot_log,
        history.latest_snapshot,
        history.snapshot_ancestry,
        audits.aggregate_daily_rollup,
        audits.aggregate_integrity_audit,
        audits.window_gap_audit,
        audits.commit_stall_audit,
        audits.window_publish_delay,
    ),
    "Table upkeep": (
        nightly.nightly_maintenance,
        nightly.validate_snapshot,
        compaction.compaction_plan,
        compaction.compact_raw_table,
        retention.snapshot_expiry,
        retention.unreachable_files,
        rollback.snapshot_rollback,
        merges.aggregate_dedup_merge,
        merges.raw_events_merge,
        evolution.schema_evolution_append,
    ),
    "Audience": (
        rollups.exact_users_rollup,
        rollups.approx_users_rollup,
        sessions.session_summary,
        sessions.top_error_pages,
        sessions.identity_components,
        automation.approx_heavy_senders,
        automation.automated_traffic_scores,
    ),
    "Models": (
        volume.volume_anomalies,
        volume.volume_forecast,
        reject_risk.reject_risk_model,
        durations.duration_imputation,
    ),
}

JOBS = tuple(job for jobs in JOBS_BY_SUBJECT.values() for job in jobs)
