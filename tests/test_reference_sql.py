"""Each job against an independent DuckDB statement of what it returns."""

import pytest

from civicpulse.plans import (
    decision_logs, decision_logs_sql, decisions, decisions_sql, incidents, incidents_sql, payloads, replays, reports,
    reports_sql, stream_log, stream_log_sql, zones, zones_sql,
)
from tests.compare import assert_same
from tests.conftest import tables

CASES = {
    "agg_zone_type_window": (decisions.agg_zone_type_window, decisions_sql.AGG_ZONE_TYPE_WINDOW_SQL),
    "agg_kind_counts": (decisions.agg_kind_counts, decisions_sql.AGG_KIND_COUNTS_SQL),
    "agg_event_span": (decisions.agg_event_span, decisions_sql.AGG_EVENT_SPAN_SQL),
    "agg_centroid": (decisions.agg_centroid, decisions_sql.AGG_CENTROID_SQL),
    "window_tumbling": (decisions.window_tumbling, decisions_sql.WINDOW_TUMBLING_SQL),
    "classify_decision": (decisions.classify_decision, decisions_sql.CLASSIFY_DECISION_SQL),
    "filter_decided": (decisions.filter_decided, decisions_sql.FILTER_DECIDED_SQL),
    "project_decision": (decisions.project_decision, decisions_sql.PROJECT_DECISION_SQL),
    "incident_decisions": (decisions.incident_decisions, decisions_sql.INCIDENT_DECISIONS_SQL),
    "mixed_cells": (decisions.mixed_cells, decisions_sql.MIXED_CELLS_SQL),
    "decision_reason_daily_counts": (decisions.decision_reason_daily_counts,
                                     decisions_sql.DECISION_REASON_DAILY_COUNTS_SQL),
    "hot_cells_topk": (decisions.hot_cells_topk, decisions_sql.HOT_CELLS_TOPK_SQL),
    "consensus_latency": (decisions.consensus_latency, decisions_sql.CONSENSUS_LATENCY_SQL),
    "self_consensus_cells": (decisions.self_consensus_cells, decisions_sql.SELF_CONSENSUS_CELLS_SQL),
    "event_id_collisions": (decisions.event_id_collisions, decisions_sql.EVENT_ID_COLLISIONS_SQL),
    "business_status": (payloads.business_status, decisions_sql.BUSINESS_STATUS_SQL),
    "default_nulls": (payloads.default_nulls, decisions_sql.DEFAULT_NULLS_SQL),
    "decision_event_id": (payloads.decision_event_id, decisions_sql.DECISION_EVENT_ID_SQL),
    "format_iso_utc": (payloads.format_iso_utc, decisions_sql.FORMAT_ISO_UTC_SQL),
    "decision_description": (payloads.decision_description, decisions_sql.DECISION_DESCRIPTION_SQL),
    "parse_event_time": (reports.parse_event_time, reports_sql.PARSE_EVENT_TIME_SQL),
    "flag_report_kind": (reports.flag_report_kind, reports_sql.FLAG_REPORT_KIND_SQL),
    "decode_envelope": (reports.decode_envelope, reports_sql.DECODE_ENVELOPE_SQL),
    "unparseable_reports": (reports.unparseable_reports, reports_sql.UNPARSEABLE_REPORTS_SQL),
    "derive_report_labels": (reports.derive_report_labels, reports_sql.DERIVE_REPORT_LABELS_SQL),
    "duplicate_report_audit": (reports.duplicate_report_audit, reports_sql.DUPLICATE_REPORT_AUDIT_SQL),
    "incident_id_conflicts": (reports.incident_id_conflicts, reports_sql.INCIDENT_ID_CONFLICTS_SQL),
    "reporter_activity": (reports.reporter_activity, reports_sql.REPORTER_ACTIVITY_SQL),
    "type_hourly_report_counts": (reports.type_hourly_report_counts,
                                  reports_sql.TYPE_HOURLY_REPORT_COUNTS_SQL),
    "source_channel_daily_counts": (reports.source_channel_daily_counts,
                                    reports_sql.SOURCE_CHANNEL_DAILY_COUNTS_SQL),
    "late_arrival_profile": (reports.late_arrival_profile, reports_sql.LATE_ARRIVAL_PROFILE_SQL),
    "unknown_report_keys": (reports.unknown_report_keys, reports_sql.UNKNOWN_REPORT_KEYS_SQL),
    "name_variant_audit": (reports.name_variant_audit, reports_sql.NAME_VARIANT_AUDIT_SQL),
    "track_incidents": (incidents.track_incidents, incidents_sql.TRACK_INCIDENTS_SQL),
    "open_incidents": (incidents.open_incidents, incidents_sql.OPEN_INCIDENTS_SQL),
    "incident_lifecycle": (incidents.incident_lifecycle, incidents_sql.INCIDENT_LIFECYCLE_SQL),
    "orphan_end_reports": (incidents.orphan_end_reports, incidents_sql.ORPHAN_END_REPORTS_SQL),
    "filter_zone_lines": (zones.filter_zone_lines, zones_sql.FILTER_ZONE_LINES_SQL),
    "zone_catalog_load": (zones.zone_catalog_load, zones_sql.ZONE_CATALOG_LOAD_SQL),
    "reports_outside_zone": (zones.reports_outside_zone, zones_sql.REPORTS_OUTSIDE_ZONE_SQL),
    "locate_zone_by_coordinates": (zones.locate_zone_by_coordinates,
                                   zones_sql.LOCATE_ZONE_BY_COORDINATES_SQL),
    "unknown_zone_reports": (zones.unknown_zone_reports, zones_sql.UNKNOWN_ZONE_REPORTS_SQL),
    "zone_decision_coverage": (zones.zone_decision_coverage, zones_sql.ZONE_DECISION_COVERAGE_SQL),
    "zone_catalog_overlaps": (zones.zone_catalog_overlaps, zones_sql.ZONE_CATALOG_OVERLAPS_SQL),
    "decision_update_log": (stream_log.decision_update_log, stream_log_sql.DECISION_UPDATE_LOG_SQL),
    "stream_watermark": (stream_log.stream_watermark, stream_log_sql.STREAM_WATERMARK_SQL),
    "stream_late_data": (stream_log.stream_late_data, stream_log_sql.STREAM_LATE_DATA_SQL),
    "agg_batch_row_count": (stream_log.agg_batch_row_count, stream_log_sql.AGG_BATCH_ROW_COUNT_SQL),
    "stale_stream_decisions": (stream_log.stale_stream_decisions,
                               stream_log_sql.STALE_STREAM_DECISIONS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = tables(dataset)
    assert_same(job(spark, folder), sql, folder)


EXTRA_CASES = {
    "zone_assignment_repair": (zones.zone_assignment_repair, zones_sql.ZONE_ASSIGNMENT_REPAIR_SQL),
    "duplicate_inflated_consensus": (decisions.duplicate_inflated_consensus,
                                     decisions_sql.DUPLICATE_INFLATED_CONSENSUS_SQL),
    "replaced_incidents": (incidents.replaced_incidents, incidents_sql.REPLACED_INCIDENTS_SQL),
    "track_incidents_stream": (replays.track_incidents_stream, incidents_sql.TRACK_INCIDENTS_STREAM_SQL),
    "stream_setting_comparison": (stream_log.stream_setting_comparison, stream_log_sql.STREAM_SETTING_COMPARISON_SQL),
    "replayed_batch_files": (decision_logs.replayed_batch_files, decision_logs_sql.REPLAYED_BATCH_FILES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXTRA_CASES))
def test_added_jobs_match_reference_sql(spark, name, dataset):
    job, sql = EXTRA_CASES[name]
    folder = tables(dataset)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_resolution_times_against_lifecycle(spark, dataset):
    """Counts and means exact; quantiles within one percent of rank of the exact ones."""
    folder = tables(dataset)
    life = incidents.incident_lifecycle(spark, folder).toPandas()
    got = {(r["district"], r["type"]): r for r in incidents.incident_resolution_times(spark, folder).collect()}
    for (d, t), grp in life.groupby(["district", "type"], dropna=False):
        key = (None if d != d else d, None if t != t else t)
        row = got[key]
        closed = grp["duration_seconds"].dropna().sort_values().tolist()
        assert row["incidents"] == len(grp) and row["closed"] == len(closed)
        if not closed:
            assert row["p50_seconds"] is None
            continue
        assert abs(row["mean_seconds"] - sum(closed) / len(closed)) < 1e-6
        assert row["max_seconds"] == closed[-1]
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            lo = closed[max(0, int((q - 0.01) * len(closed)) - 1)]
            hi = closed[min(len(closed) - 1, int((q + 0.01) * len(closed)) + 1)]
            assert lo <= row[col] <= hi


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_reporters_within_ten_percent(spark, dataset):
    from tests.compare import duck
    folder = tables(dataset)
    exact = duck(reports_sql._with_reports("""
        SELECT CAST(event_ts AS DATE) AS day, district, count(*) AS reports,
               count(DISTINCT reporter_id) AS reporters
        FROM reports WHERE event_ts IS NOT NULL AND reporter_id IS NOT NULL GROUP BY ALL"""), folder)
    want = {(r.day.date(), None if r.district != r.district else r.district): (r.reports, r.reporters)
            for r in exact.itertuples()}
    got = reports.approx_distinct_reporters(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        n, d = want[(r["day"], r["district"])]
        assert r["reports"] == n
        assert abs(r["reporters"] - d) <= 0.1 * d


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_broker_lag_quantiles_within_rank_bounds(spark, dataset):
    from tests.compare import duck
    folder = tables(dataset)
    lags = duck(reports_sql._with_reports("""
        SELECT CAST(event_ts AS DATE) AS day, (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1000000.0 AS lag
        FROM reports WHERE event_ts IS NOT NULL"""), folder)
    by_day = {d.date(): sorted(g["lag"]) for d, g in lags.groupby("day")}

    def exact(values, rank):
        import math
        k = max(1, math.ceil(rank * len(values)))
        return values[min(k, len(values)) - 1]

    got = reports.broker_lag_quantiles(spark, folder).collect()
    assert len(got) == len(by_day)
    for r in got:
        values = by_day[r["day"]]
        assert r["reports"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert exact(values, q - 0.01) - 1e-9 <= r[col] <= exact(values, q + 0.01) + 1e-9
