"""Registry of the jobs and reports available from the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sightcount.plans.counts import compaction, history, recount, result_log, rollback
from sightcount.plans.devices import faults, forecast, health, profiles
from sightcount.plans.identity import clusters, erasure, unseen
from sightcount.plans.offsets import (
    batches,
    capacity,
    commits,
    lag,
    positions,
    topic_health,
)
from sightcount.plans.payloads import audits, decoding, quarantine
from sightcount.plans.traffic import between_devices, daily, organisations, reach
from sightcount.streaming.counters import audit, jobs, recovery
from sightcount.streaming.monitors import commit_delay, rejects, sketches
from sightcount.streaming.tables import daily_totals, landing, relations, windows

Job = Callable[..., DataFrame]

STREAMS: tuple[Job, ...] = (
    jobs.raw_key_count_job,
    jobs.day_key_count_job,
    jobs.raw_key_job_resume,
    jobs.day_key_job_checked_resume,
    jobs.server_day_lines_job,
    jobs.message_log_job,
    jobs.both_jobs_side_by_side,
    jobs.ten_second_batch_counts,
    landing.land_captures,
    daily_totals.daily_counts_upsert,
    daily_totals.stream_running_daily_totals,
    daily_totals.stream_deduplicated_counts,
    relations.entity_device_relation_upsert,
    relations.stream_visits,
    windows.stream_on_time_hourly_counts,
    windows.stream_sliding_org_load,
    rejects.stream_device_status,
    rejects.stream_reject_rate_alerts,
    commit_delay.stream_commit_delay,
    sketches.approx_daily_reach,
    sketches.approx_heavy_pairs,
)

BYTE_STREAMS: tuple[Job, ...] = (jobs.live_count_job, jobs.wire_topic_count_job)

RECOVERY_JOBS: tuple[Job, ...] = (
    recovery.restart_with_replay,
    recovery.restart_exactly_once,
    audit.count_audit,
)

BATCH_JOBS: tuple[Job, ...] = (
    recount.day_key_counts,
    recount.raw_key_counts,
    recount.org_day_key_count_job,
    recount.late_data_restatement,
    result_log.result_lines_export,
    result_log.total_result_log,
    history.archive_backfill,
    history.count_table_expiry,
    rollback.daily_counts_rollback,
    compaction.compact_batch_output,
    erasure.entity_erasure,
    decoding.decode_message_bytes,
    decoding.decode_headers,
    decoding.unnest_sightings,
    decoding.faces_without_ids,
    quarantine.rejected_messages,
    quarantine.message_accounting,
    quarantine.strict_mode_check,
    quarantine.quarantine_repair,
    quarantine.encoding_repair,
    audits.face_count_distribution,
    audits.capture_time_audit,
    audits.payload_field_profile,
    audits.day_key_collisions,
    positions.saved_offsets,
    positions.start_positions,
    positions.next_batch_messages,
    positions.offset_store_upsert,
    batches.batch_offset_ranges,
    batches.rewind_offsets_by_hour,
    batches.replay_ranges_by_date,
    capacity.rate_cap_wait,
    capacity.intake_cap_sizing,
    capacity.partition_rebalance_plan,
    commits.commit_rewinds,
    commits.shared_offset_conflicts,
    lag.consumer_lag,
    lag.consumer_lag_history,
    topic_health.offset_gaps,
    topic_health.duplicate_deliveries,
    topic_health.partition_balance,
    health.device_silences,
    health.device_clock_offsets,
    health.approx_delay_quantiles,
    health.registry_reconciliation,
    health.daily_volume_anomalies,
    forecast.device_traffic_forecast,
    profiles.device_profile_clusters,
    faults.device_fault_scores,
    daily.device_daily_traffic,
    daily.local_day_counts,
    daily.top_entities_per_device,
    reach.new_and_returning_entities,
    reach.rolling_week_reach,
    reach.approx_reach_rollup,
    organisations.org_daily_counts,
    organisations.traffic_rollup,
    organisations.org_tree_totals,
    between_devices.device_overlap,
    between_devices.device_flows,
    clusters.entity_id_clusters,
    clusters.id_cluster_update,
    clusters.merged_entity_day_counts,
    unseen.approx_unseen_entities,
)

JOBS: dict[str, Job] = {
    job.__name__: job for job in (*STREAMS, *BYTE_STREAMS, *RECOVERY_JOBS, *BATCH_JOBS)
}
