"""Cost, anomaly, health, incident and alert jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.common import as_of_ts
from tidewatch.operators import anomalies as an
from tidewatch.operators import costs as cs
from tidewatch.operators import incidents as inc
from tidewatch.operators import logs as lg
from tidewatch.operators import telemetry as tm
from tidewatch.plans import quality, telemetry
from tidewatch.plans.context import Ctx

# ---------------------------------------------------------------- costs


def budgets(ctx: Ctx, rows=None) -> DataFrame:
    return ctx.spark.createDataFrame(rows or cs.DEFAULT_BUDGETS, "source string, resource string, budget_usd double")


def daily_costs(ctx: Ctx) -> DataFrame:
    return ctx.memo("daily_costs", lambda: _daily_costs(ctx))


def _daily_costs(ctx: Ctx) -> DataFrame:
    """``(source, resource, day, cost_usd)``: cloud billing plus vendor payloads."""
    cloud = cs.billing_rollup(ctx.table("billing_export")).select(
        F.lit("cloud").alias("source"), F.col("service").alias("resource"), "day", "cost_usd")
    return cloud.unionByName(cs.unify_vendor_costs(ctx.table("vendor_payloads")))


def projected_costs(ctx: Ctx) -> DataFrame:
    return ctx.memo("projected_costs", lambda: _projected_costs(ctx))


def _projected_costs(ctx: Ctx) -> DataFrame:
    return cs.budget_projection(daily_costs(ctx), budgets(ctx))


def billing_rollup(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Daily USD cost and usage per billed cloud service."""
    return cs.billing_rollup(Ctx(spark, root, as_of).table("billing_export"))


def cost_by_project(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Daily cloud cost per billing project and service, with credits applied."""
    return cs.cost_by_project(Ctx(spark, root, as_of).table("billing_export"))


def unify_vendor_costs(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Daily vendor costs from their raw payloads."""
    return cs.unify_vendor_costs(Ctx(spark, root, as_of).table("vendor_payloads"))


def budget_projection(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Daily cost rows with budget and month projections."""
    return projected_costs(Ctx(spark, root, as_of))


def cost_spike(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Days with spend far above the previous 30 days."""
    return cs.cost_spike(projected_costs(Ctx(spark, root, as_of)))


def budget_burn_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("budget_burn_rows", lambda: _budget_burn_rows(ctx))


def _budget_burn_rows(ctx: Ctx) -> DataFrame:
    return cs.budget_burn(projected_costs(ctx), ctx.as_of)


def budget_burn(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Resources whose month-to-date projection nears the budget."""
    return budget_burn_rows(Ctx(spark, root, as_of))


def weekly_cost_digest(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """This week's spend per source against last week and the budget."""
    ctx = Ctx(spark, root, as_of)
    return cs.weekly_cost_digest(projected_costs(ctx), budgets(ctx), ctx.as_of)


def top_costs(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The fifty costliest resources of the last week."""
    ctx = Ctx(spark, root, as_of)
    return cs.top_costs(projected_costs(ctx), ctx.as_of)


# ---------------------------------------------------------------- service health


def health_rows(ctx: Ctx, start=None, end=None, data_before=None, days: int = 30) -> DataFrame:
    """Hourly service-health rows for request-serving services: metrics, error log
    counts and bad-endpoint counts, for hours in ``[start, end)`` (default: the 30 days
    before ``as_of``), from data earlier than ``data_before`` when given."""
    if start is None and end is None and data_before is None and days == 30:
        return ctx.memo("health_rows", lambda: _health_rows(ctx, None, None, None, days))
    return _health_rows(ctx, start, end, data_before, days)


def _health_rows(ctx: Ctx, start, end, data_before, days: int) -> DataFrame:
    a = as_of_ts(ctx.as_of)
    end = end if end is not None else a
    start = start if start is not None else a - F.make_interval(days=F.lit(days))
    points = ctx.table("metric_points")
    logs = ctx.table("log_entries")
    if data_before is not None:
        metrics_all = tm.service_metrics(points.filter(F.col("ts") < data_before))
        signals_all = lg.service_log_signals(logs.filter(F.col("ts") < data_before))
    else:
        metrics_all = telemetry.service_metric_rows(ctx)
        signals_all = telemetry.log_signal_rows(ctx)
    metrics = metrics_all.filter((F.col("hour") >= start) & (F.col("hour") < end))
    signals = signals_all.select(
        "service_name", "hour", "error_log_count", F.size("bad_endpoints").cast("int").alias("bad_endpoint_count"))
    j = metrics.join(signals, ["service_name", "hour"], "left")
    return j.select(
        "service_name", "hour", "request_count", "error_count", "error_rate_pct", "p50_latency_ms", "p95_latency_ms",
        "p99_latency_ms", "instance_count", F.coalesce("error_log_count", F.lit(0)).cast("long").alias("error_log_count"),
        F.coalesce("bad_endpoint_count", F.lit(0)).alias("bad_endpoint_count"))


HEALTH_KEY = ["service_name", "hour"]


def merge_by_key(target: DataFrame, source: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """Upsert: source rows replace matching target rows column by column (a NULL in
    the source overwrites), new keys are inserted and unmatched target rows stay."""
    columns = columns or [c for c in source.columns if c not in key]
    t = target.select(*key, *[F.col(c).alias(f"t__{c}") for c in columns], F.lit(True).alias("t__hit"))
    s = source.select(*key, *[F.col(c).alias(f"s__{c}") for c in columns], F.lit(True).alias("s__hit"))
    j = t.join(s, key, "full_outer")
    matched = F.coalesce(F.col("s__hit"), F.lit(False))
    return j.select(*key, *[F.when(matched, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c) for c in columns])


def telemetry_health(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Hourly health rows of the last 30 days per request-serving service."""
    return health_rows(Ctx(spark, root, as_of))


def merge_service_health(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Yesterday's stored health table with the last day's freshly computed rows merged in."""
    ctx = Ctx(spark, root, as_of)
    a = as_of_ts(ctx.as_of)
    cut = a - F.expr("INTERVAL 24 HOURS")
    target = health_rows(ctx, start=cut - F.expr("INTERVAL 30 DAYS"), end=cut, data_before=cut)
    source = health_rows(ctx, start=cut, end=a)
    return merge_by_key(target, source, HEALTH_KEY)


# ---------------------------------------------------------------- detectors


def error_rate_spike(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Services whose recent error rate doubled against the weekly baseline."""
    ctx = Ctx(spark, root, as_of)
    return an.error_rate_spike(telemetry.service_metric_rows(ctx), ctx.as_of)


def job_duration_drift_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("job_duration_drift_rows", lambda: _job_duration_drift_rows(ctx))


def _job_duration_drift_rows(ctx: Ctx) -> DataFrame:
    a = as_of_ts(ctx.as_of)
    runs = ctx.table("job_runs")
    cut = a - F.expr("INTERVAL 4 HOURS")
    recent = tm.duration_p95_between(runs, cut, a, "recent_p95_ms")
    base = tm.duration_p95_between(runs, a - F.expr("INTERVAL 14 DAYS"), cut, "baseline_p95_ms")
    return an.job_duration_drift(recent, base)


def job_duration_drift(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Jobs whose recent p95 duration drifted above their two-week norm."""
    return job_duration_drift_rows(Ctx(spark, root, as_of))


def idle_sink_rows(ctx: Ctx) -> DataFrame:
    return an.idle_sinks(quality.adaptive_rows(ctx).withColumn("auto_discovered", F.lit(True)), ctx.as_of)


def idle_sinks(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One summary alert naming CDC tables that stopped receiving writes."""
    return idle_sink_rows(Ctx(spark, root, as_of))


def api_degradation_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("api_degradation_rows", lambda: _api_degradation_rows(ctx))


def _api_degradation_rows(ctx: Ctx) -> DataFrame:
    return an.api_degradation(telemetry.api_error_count_rows(ctx, hours=2), ctx.as_of)


def api_degradation(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Vendors whose latest hourly error rate in logs is above ten percent."""
    return api_degradation_rows(Ctx(spark, root, as_of))


def host_pressure_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("host_pressure_rows", lambda: _host_pressure_rows(ctx))


def _host_pressure_rows(ctx: Ctx) -> DataFrame:
    a = as_of_ts(ctx.as_of)
    return an.host_pressure(tm.host_means(ctx.table("metric_points"), a - F.expr("INTERVAL 2 HOURS"), a))


def host_pressure(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Hosts whose two-hour mean utilisation is too high."""
    return host_pressure_rows(Ctx(spark, root, as_of))


def job_problem_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("job_problem_rows", lambda: _job_problem_rows(ctx))


def _job_problem_rows(ctx: Ctx) -> DataFrame:
    sched = telemetry.schedule_rows(ctx)
    enabled = sched.filter((F.col("state") == "ENABLED") & (F.col("target_type") == "cloud_run_job")).select(
        F.col("target_name").alias("job_name")).distinct()
    status = telemetry.job_status_rows(ctx).select("job_name", "job_status")
    missed = telemetry.missed_schedule_rows(ctx).filter("missed").select("job_name").distinct().withColumn("missed", F.lit(True))
    j = status.join(enabled, "job_name", "left_semi").join(missed, "job_name", "left")
    state = F.when(F.col("missed") & F.col("job_status").isin("succeeded", "failed"), "missed").otherwise(F.col("job_status"))
    return an.job_problems(j.select("job_name", state.alias("state")))


def job_problems(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Scheduled jobs whose latest state is failed, missed, cancelled or stuck."""
    return job_problem_rows(Ctx(spark, root, as_of))


def silent_failure_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("silent_failure_rows", lambda: _silent_failure_rows(ctx))


def _silent_failure_rows(ctx: Ctx) -> DataFrame:
    return an.silent_failures(health_rows(ctx))


def silent_failures(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Services logging errors while their HTTP error rate looks healthy."""
    return silent_failure_rows(Ctx(spark, root, as_of))


def endpoint_failure_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("endpoint_failure_rows", lambda: _endpoint_failure_rows(ctx))


def _endpoint_failure_rows(ctx: Ctx) -> DataFrame:
    return an.endpoint_failures(telemetry.log_signal_rows(ctx))


def endpoint_failures(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Services whose latest hour has failing endpoints."""
    return endpoint_failure_rows(Ctx(spark, root, as_of))


# ---------------------------------------------------------------- incidents and alerts


def incident_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("incident_rows", lambda: _incident_rows(ctx))


def _incident_rows(ctx: Ctx) -> DataFrame:
    h = ctx.table("check_history").filter(F.col("run_ts") <= as_of_ts(ctx.as_of))
    return inc.incident_lifecycle(h)


def incident_lifecycle(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Incidents opened and resolved by the check history."""
    return incident_rows(Ctx(spark, root, as_of)).drop("observed")


def incident_alerts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One alert per incident."""
    return inc.incident_alerts(incident_rows(Ctx(spark, root, as_of))).drop("table_name")


def data_downtime(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Hours per table and month in which its data was known to be bad."""
    ctx = Ctx(spark, root, as_of)
    history = ctx.table("check_history").where(F.col("run_ts") <= as_of_ts(ctx.as_of))
    return inc.data_downtime(history, inc.incident_lifecycle(history), ctx.as_of)


def incident_rollup(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Databases with three or more open table-level incidents."""
    return inc.incident_rollup(incident_rows(Ctx(spark, root, as_of)))


def suppression_candidates(ctx: Ctx) -> DataFrame:
    return ctx.memo("suppression_candidates", lambda: _suppression_candidates(ctx))


def _suppression_candidates(ctx: Ctx) -> DataFrame:
    sig = telemetry.log_signal_rows(ctx).filter(F.size("bad_endpoints") > 0)
    return sig.select(F.lit("endpoint_failures").alias("alert_type"), "service_name",
                      (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("at"))


def suppress_alerts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Endpoint-failure alerts that fire after four-hour suppression."""
    return inc.suppress_alerts(suppression_candidates(Ctx(spark, root, as_of)))


def _alert(df: DataFrame, alert_type_col, subject: str, fired_at, provider=None) -> DataFrame:
    return df.select(
        F.col("alert_type") if alert_type_col is None else alert_type_col,
        "severity",
        F.col(subject).cast("string").alias("subject"),
        fired_at.alias("fired_at"),
        (F.col(provider) if provider else F.lit(None).cast("string")).alias("provider"),
    )


def anomaly_alerts(ctx: Ctx) -> DataFrame:
    """Alerts of the eight detectors at ``as_of``, in one shape; the summary of idle tables has no subject."""
    a = as_of_ts(ctx.as_of)
    frames = [
        _alert(an.error_rate_spike(telemetry.service_metric_rows(ctx), ctx.as_of), None, "service_name", a),
        _alert(job_duration_drift_rows(ctx), None, "job_name", a),
        _alert(idle_sink_rows(ctx).withColumn("subject", F.lit("")), None, "subject", a),
        _alert(api_degradation_rows(ctx), None, "provider", a, provider="provider"),
        _alert(host_pressure_rows(ctx), None, "host", a),
        _alert(job_problem_rows(ctx), None, "job_name", a),
        _alert(silent_failure_rows(ctx), None, "service_name", a),
        _alert(endpoint_failure_rows(ctx), None, "service_name", a),
    ]
    return reduce(lambda x, y: x.unionByName(y), frames)


def detector_alerts(ctx: Ctx) -> DataFrame:
    return ctx.memo("detector_alerts", lambda: _detector_alerts(ctx))


def _detector_alerts(ctx: Ctx) -> DataFrame:
    """Alerts of all detectors at ``as_of`` plus incident alerts, in one shape."""
    a = as_of_ts(ctx.as_of)
    frames = [
        _alert(inc.incident_alerts(incident_rows(ctx)), None, "table_name", F.col("fired_at")),
        _alert(an.error_rate_spike(telemetry.service_metric_rows(ctx), ctx.as_of), None, "service_name", a),
        _alert(job_duration_drift_rows(ctx), None, "job_name", a),
        _alert(host_pressure_rows(ctx), None, "host", a),
        _alert(job_problem_rows(ctx), None, "job_name", a),
        _alert(silent_failure_rows(ctx), None, "service_name", a),
        _alert(endpoint_failure_rows(ctx), None, "service_name", a),
        _alert(api_degradation_rows(ctx), None, "provider", a, provider="provider"),
        _alert(budget_burn_rows(ctx), None, "source", a),
    ]
    return reduce(lambda x, y: x.unionByName(y), frames)


def vendor_statuses(ctx: Ctx) -> DataFrame:
    return ctx.memo("vendor_statuses", lambda: _vendor_statuses(ctx))


def _vendor_statuses(ctx: Ctx) -> DataFrame:
    p = ctx.table("vendor_payloads")
    return tm.provider_status(p).select("provider", "polled_at", "overall_status")


def alert_outbox(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Alerts of the last two hours ready to send."""
    ctx = Ctx(spark, root, as_of)
    return inc.alert_outbox(detector_alerts(ctx), vendor_statuses(ctx), ctx.as_of)


def all_alerts(ctx: Ctx) -> DataFrame:
    return ctx.memo("all_alerts", lambda: _all_alerts(ctx))


def _all_alerts(ctx: Ctx) -> DataFrame:
    fired = inc.suppress_alerts(suppression_candidates(ctx)).select(
        "alert_type", F.lit("warn").alias("severity"), F.col("service_name").alias("subject"), "fired_at",
        F.lit(None).cast("string").alias("provider"))
    return detector_alerts(ctx).unionByName(fired)


def alert_feed(spark: SparkSession, root: str, as_of: str | None = None, limit: int = 50) -> DataFrame:
    """All alerts, most severe and newest first, for display."""
    ctx = Ctx(spark, root, as_of)
    ranked = inc.rank_alerts(all_alerts(ctx), limit=limit)
    return ranked.select("rank", "alert_type", "severity", "subject", "fired_at")
