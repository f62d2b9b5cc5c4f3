"""Telemetry, job, schedule, vendor and log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.common import as_of_ts
from tidewatch.operators import logs as lg
from tidewatch.operators import telemetry as tm
from tidewatch.plans.context import Ctx


def _points(ctx: Ctx, before=None) -> DataFrame:
    p = ctx.table("metric_points")
    return p.filter(F.col("ts") < as_of_ts(before)) if before is not None else p


def service_metrics(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Hourly request, error, latency and instance figures per service."""
    ctx = Ctx(spark, root, as_of)
    return service_metric_rows(ctx)


def host_metrics(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Hourly mean utilisation per host and instance."""
    ctx = Ctx(spark, root, as_of)
    return tm.host_metrics(_points(ctx))


def job_duration_baseline(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Two-week p95 run duration per job."""
    ctx = Ctx(spark, root, as_of)
    return tm.job_duration_baseline(ctx.table("job_runs"), ctx.as_of)


def job_status_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("job_status_rows", lambda: _job_status_rows(ctx))


def _job_status_rows(ctx: Ctx) -> DataFrame:
    runs = ctx.table("job_runs")
    return tm.job_status(runs, tm.job_duration_baseline(runs, ctx.as_of), ctx.as_of)


def job_status(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Current state of each job from its newest execution."""
    return job_status_rows(Ctx(spark, root, as_of))


def job_executions(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each job's runs of the last two days, newest first."""
    ctx = Ctx(spark, root, as_of)
    return tm.job_executions(ctx.table("job_runs"), ctx.as_of)


def job_failure_causes(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """What each failed job run last reported as an error, and how many runs in a row have failed."""
    ctx = Ctx(spark, root, as_of)
    return lg.job_failure_causes(tm.failed_runs(ctx.table("job_runs"), ctx.as_of), ctx.table("log_entries"))


def schedule_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("schedule_rows", lambda: _schedule_rows(ctx))


def _schedule_rows(ctx: Ctx) -> DataFrame:
    return tm.schedule_targets(ctx.table("job_schedules"))


def classify_schedules(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Target type, target name and last attempt of each scheduler job."""
    ctx = Ctx(spark, root, as_of)
    return schedule_rows(ctx).select("scheduler_name", "target_type", "target_name", "last_attempt")


def missed_schedule_rows(ctx: Ctx, late_minutes: int = 60) -> DataFrame:
    sched = schedule_rows(ctx).filter(F.col("target_type") == "cloud_run_job")
    status = job_status_rows(ctx).filter(~F.col("job_status").isin("running", "stuck")).select(
        F.col("job_name").alias("target_name"), F.col("last_execution_at").alias("last_run_at"))
    j = tm.next_due(sched.join(status, "target_name"), "last_run_at")
    a = as_of_ts(ctx.as_of)
    late = (F.unix_micros(a) - F.unix_micros("next_due")) > late_minutes * 60_000_000
    return j.select("scheduler_name", F.col("target_name").alias("job_name"), "last_run_at", "next_due",
                    F.coalesce(late, F.lit(False)).alias("missed"), "state")


def missed_schedules(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Schedules whose next cron time after the job's last run passed over an hour ago."""
    ctx = Ctx(spark, root, as_of)
    return missed_schedule_rows(ctx).drop("state")


def provider_status(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Status of each vendor at each status-page or incident-feed poll."""
    ctx = Ctx(spark, root, as_of)
    return tm.provider_status(ctx.table("vendor_payloads"))


def account_status(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Usability of each vendor account at each balance or key probe."""
    ctx = Ctx(spark, root, as_of)
    return tm.account_status(ctx.table("vendor_payloads"))


# ---------------------------------------------------------------- logs


def service_metric_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("service_metrics", lambda: tm.service_metrics(ctx.table("metric_points")))


def log_signal_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("service_log_signals", lambda: lg.service_log_signals(ctx.table("log_entries")))


def _recent_entries(ctx: Ctx, hours: int) -> DataFrame:
    """Entries of the last ``hours``; the window is applied first, so that the scan reads and deduplicates only these."""
    return lg.enrich(lg.distinct_entries(lg.in_window(ctx.table("log_entries"), ctx.as_of, hours)))


def _day_entries(ctx: Ctx) -> DataFrame:
    return ctx.memo("log_entries_day", lambda: _recent_entries(ctx, 24))


def flatten_logs(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One readable line per log entry."""
    return lg.flatten_logs(Ctx(spark, root, as_of).table("log_entries"))


def flag_timeouts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Server-error requests that were timeouts."""
    return lg.flag_timeouts(Ctx(spark, root, as_of).table("log_entries"))


def error_patterns(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Recurring error patterns of each service over 30 days, with those that are new today."""
    ctx = Ctx(spark, root, as_of)
    return lg.error_patterns(ctx.table("log_entries"), ctx.as_of)


def error_headlines(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Most telling line and short description of each application error."""
    return lg.error_headlines(Ctx(spark, root, as_of).table("log_entries"))


def normalize_endpoints(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Endpoint template of each request URL."""
    return lg.normalize_endpoints(Ctx(spark, root, as_of).table("log_entries"))


def service_log_signals(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per service and hour: application errors and failing endpoints."""
    return log_signal_rows(Ctx(spark, root, as_of))


def attribute_errors(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Application errors of the last day tied to their request's endpoint."""
    return lg.attribute_errors(_day_entries(Ctx(spark, root, as_of)))


def background_error_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("background_error_rows", lambda: _background_error_rows(ctx))


def _background_error_rows(ctx: Ctx) -> DataFrame:
    return lg.background_errors(_day_entries(ctx))


def background_errors(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Application errors of the last day tied to no request."""
    return background_error_rows(Ctx(spark, root, as_of))


def error_bursts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Background errors grouped into bursts."""
    return lg.error_bursts(background_error_rows(Ctx(spark, root, as_of)))


def failure_reasons(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Reasons of the newest non-timeout server errors per endpoint."""
    return lg.failure_reasons(_day_entries(Ctx(spark, root, as_of)))


def endpoint_breakdown(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per endpoint over the last day: requests, errors, timeouts, logged errors, rate."""
    e = _day_entries(Ctx(spark, root, as_of))
    return lg.endpoint_breakdown(e, lg.attribute_errors(e))


def endpoint_log_sample(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Drill-down sample of each endpoint's recent requests."""
    return lg.endpoint_log_sample(_day_entries(Ctx(spark, root, as_of)))


def log_search(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Newest log lines of every job and service."""
    ctx = Ctx(spark, root, as_of)
    return lg.log_search(_recent_entries(ctx, 48), ctx.as_of)


def api_error_count_rows(ctx: Ctx, hours: int = 30 * 24) -> DataFrame:
    """Per provider and hour of the window: log lines naming it and errors among them."""
    return ctx.memo(f"api_error_counts:{hours}", lambda: _api_error_count_rows(ctx, hours))


def _api_error_count_rows(ctx: Ctx, hours: int) -> DataFrame:
    providers = [r[0] for r in ctx.table("vendor_payloads").select("provider").distinct().collect() if r[0] is not None]
    a = as_of_ts(ctx.as_of)
    start = a - F.make_interval(hours=F.lit(hours))
    logs = ctx.table("log_entries").filter((F.col("ts") >= start) & (F.col("ts") < a))
    e = lg.enrich(lg.distinct_entries(logs)).withColumn("hour", F.date_trunc("hour", "ts"))
    low = F.lower(F.col("line"))
    named = F.filter(F.array(*[F.lit(p) for p in providers]) if providers else F.array().cast("array<string>"),
                     lambda p: low.contains(F.lower(p)))
    err_words = r"(?i)(error|exception|failed|timed out|timeout|\b5\d\d\b)"
    errorish = F.col("is_error") | F.col("line").rlike(err_words)
    hits = e.select("hour", F.explode(named).alias("provider"), errorish.alias("err"))
    counts = hits.groupBy("provider", "hour").agg(F.count(F.lit(1)).alias("mentions"), F.count_if("err").alias("errors"))
    prov = ctx.spark.createDataFrame([(p,) for p in providers], "provider string")
    grid = prov.select("provider", F.explode(F.sequence(F.date_trunc("hour", start), a - F.expr("INTERVAL 1 HOUR"),
                                                        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    out = grid.join(counts, ["provider", "hour"], "left")
    m = F.coalesce("mentions", F.lit(0)).cast("long")
    er = F.coalesce("errors", F.lit(0)).cast("long")
    return out.select("provider", "hour", m.alias("mentions"), er.alias("errors"),
                      F.when(m > 0, er * 100.0 / m).alias("error_rate_pct"))


def api_error_counts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per vendor and hour: log lines mentioning it, and errors among them."""
    return api_error_count_rows(Ctx(spark, root, as_of))
