"""Physical plan properties: no Python in batch jobs, no pairwise joins, pruned scans."""

import os

import pytest

from tidewatch.plans import alerts, catalog, quality, reports, telemetry

BATCH_JOBS = [
    quality.dedup_count, quality.dedup_sum, quality.judge_segment_values, quality.segment_profile, quality.infer_cadence,
    quality.reconcile_subset, catalog.cross_source_rules, catalog.select_segments, telemetry.service_metrics,
    telemetry.background_errors, telemetry.failure_reasons, telemetry.missed_schedules, telemetry.endpoint_log_sample,
    alerts.budget_projection, alerts.suppress_alerts, alerts.incident_lifecycle, reports.freshness_board,
]
PAIRWISE = ["CartesianProduct", "BroadcastNestedLoopJoin"]
PYTHON = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pairwise_join(spark, data_dir, job):
    p = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(x in p for x in PYTHON), p
    assert not any(x in p for x in PAIRWISE), p


def test_dedup_count_reads_only_key_columns(spark, data_dir):
    df = quality.dedup_count(spark, os.path.join(data_dir, "sf0.001"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "net_sales" not in p and "brand" not in p


def test_recent_profile_pushes_tombstone_filter(spark, data_dir):
    df = quality.segment_profile(spark, os.path.join(data_dir, "sf0.001"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(_peerdb_is_deleted), EqualTo(_peerdb_is_deleted,0)]" in p


@pytest.mark.parametrize("job, column", [(telemetry.log_search, "ts"), (telemetry.api_error_counts, "ts"), (telemetry.job_executions, "create_time")],
                         ids=lambda value: getattr(value, "__name__", value))
def test_time_window_reaches_the_scan(spark, data_dir, job, column):
    p = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert f"GreaterThan({column}," in p or f"GreaterThanOrEqual({column}," in p
