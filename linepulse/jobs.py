"""Registry of jobs by name, used by the CLI and schedulers."""

from linepulse.plans.complaints import evidence, tickets
from linepulse.plans.customers import experience, usage
from linepulse.plans.history import alignment, erasure, subscribers, trends, upserts
from linepulse.plans.ingest import (
    daily_run,
    gated_publish,
    inferred,
    inspection,
    layers,
    load,
    restart,
)
from linepulse.plans.mart import build, drilldown, incremental, sharing, snapshots
from linepulse.plans.models import (
    anomalies,
    churn,
    clusters,
    forecast,
    root_causes,
    throughput,
)
from linepulse.plans.quality import (
    audits,
    freshness,
    key_reports,
    quarantine,
    rules,
    suites,
)
from linepulse.plans.sites import mobility, priorities, scorecards
from linepulse.plans.sketches import activity
from linepulse.streaming import care, network

# Each job takes a SparkSession and the input table directory, and returns a DataFrame.
JOBS = {
    job.__name__: job
    for job in (
        load.raw_load_full_refresh,
        inferred.raw_load_inferred,
        layers.staging_layer_build,
        layers.source_csv_export,
        daily_run.csv_to_mart_run,
        daily_run.daily_run_stage_status,
        restart.daily_run_restart,
        gated_publish.gated_mart_publish,
        inspection.landing_schema_inference,
        inspection.landing_header_drift,
        inspection.landing_rejected_lines,
        build.cx_kpi_rollup,
        build.cx_kpi_rollup_validated,
        build.mart_preview,
        drilldown.subscriber_cx_profile,
        drilldown.cx_kpi_subtotals,
        snapshots.snapshot_aligned_rollup,
        snapshots.mart_backfill,
        incremental.mart_incremental_complaints,
        sharing.mart_for_sharing,
        suites.model_key_tests,
        suites.declared_data_checks,
        rules.rule_driven_checks,
        rules.rule_failure_values,
        quarantine.source_row_quarantine,
        key_reports.duplicate_key_report,
        key_reports.unaccepted_value_report,
        key_reports.orphan_key_report,
        key_reports.source_coverage_patterns,
        audits.mart_reconciliation,
        audits.join_fanout_audit,
        audits.snapshot_date_audit,
        audits.kpi_value_profile,
        freshness.feed_arrival_completeness,
        freshness.delivery_volume_change,
        alignment.snapshot_asof_alignment,
        subscribers.subscriber_attribute_versions,
        subscribers.subscriber_base_movement,
        subscribers.cohort_retention,
        subscribers.kpi_distribution_drift,
        trends.arpu_mix_rate_bridge,
        trends.device_change_effect,
        trends.tenure_survival_curve,
        upserts.subscriber_current_upsert,
        upserts.daily_traffic_restatement,
        erasure.former_subscriber_erasure,
        scorecards.site_scorecard,
        scorecards.worst_sites_per_segment,
        scorecards.revenue_at_risk,
        scorecards.site_throughput_percentiles,
        scorecards.site_period_change,
        mobility.site_fallback_resolution,
        mobility.site_daypart_load,
        mobility.site_commute_flows,
        mobility.site_catchment_areas,
        mobility.site_importance_rank,
        priorities.site_5g_rollout_priority,
        priorities.site_outage_exposure,
        usage.tenure_bucket_kpis,
        usage.traffic_gb_by_device,
        usage.data_traffic_concentration,
        usage.fading_usage_lines,
        usage.stratified_survey_sample,
        experience.churn_lift_by_complaint,
        experience.churn_by_drop_decile,
        experience.kpi_correlations,
        experience.subscriber_experience_index,
        tickets.complaint_window_counts,
        tickets.complaint_episodes,
        tickets.rolling_complainants_by_site,
        tickets.site_complaint_spikes,
        evidence.voice_quality_at_complaint,
        evidence.throughput_around_complaint,
        evidence.complaints_by_segment_at_time,
        activity.approx_weekly_site_reach,
        activity.approx_rolling_active_lines,
        activity.approx_throughput_quantiles,
        activity.approx_frequent_reporters,
        churn.churn_driver_odds,
        churn.churn_propensity_scores,
        churn.technical_complaint_risk,
        churn.complaint_effect_on_churn,
        clusters.subscriber_usage_clusters,
        throughput.site_device_effects,
        throughput.missing_throughput_estimates,
        forecast.site_complaint_forecast,
        anomalies.network_anomaly_detection,
        root_causes.kpi_change_root_causes,
        network.stream_site_network_kpis,
        network.stream_latest_network_snapshot,
        network.stream_voice_data_alignment,
        network.stream_feed_checks,
        network.stream_mart_refresh,
        care.stream_rolling_complaints,
        care.stream_technical_complainants,
        care.stream_complaints_after_drops,
        care.stream_poor_voice_alerts,
    )
}

# Streaming jobs, keyed by target table name.
STREAMS = {
    stream.name: stream
    for stream in (
        network.SiteNetworkKpis,
        network.LatestVoiceSnapshot,
        network.VoiceDataAlignment,
        network.FeedChecks,
        network.MartRefresh,
        care.RollingComplaints,
        care.TechnicalComplainants,
        care.ComplaintsAfterDrops,
        care.PoorVoiceAlerts,
    )
}
