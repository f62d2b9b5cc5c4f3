"""Dashboard reports composed from the other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.common import as_of_ts, status_of_rank, status_rank, worse_status
from tidewatch.operators import checks, incidents as inc, reports as rp, telemetry as tm
from tidewatch.plans import alerts, catalog, quality, telemetry
from tidewatch.plans.context import Ctx


def ops_summary(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One-row operations overview."""
    ctx = Ctx(spark, root, as_of)
    a = as_of_ts(ctx.as_of)
    points = ctx.table("metric_points")
    services = points.filter(F.col("metric").isin(*tm.REQUEST_METRICS) & (F.col("ts") >= a - F.expr("INTERVAL 24 HOURS"))
                             & (F.col("ts") < a)).agg(F.count_distinct("service_name").alias("services"))
    jobs = ctx.table("job_runs").agg(F.count_distinct("job_name").alias("jobs"))
    failing = telemetry.job_status_rows(ctx).agg(F.count_if(F.col("job_status") == "failed").alias("failing_jobs"))
    outbox = inc.alert_outbox(alerts.detector_alerts(ctx), alerts.vendor_statuses(ctx), ctx.as_of).agg(
        F.count(F.lit(1)).alias("open_alerts"), F.count_if(F.col("severity") == "critical").alias("critical_alerts"))
    day = F.to_date(a)
    spend = alerts.projected_costs(ctx).filter((F.col("day") >= F.date_sub(day, 7)) & (F.col("day") < day)).agg(
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("spend_7d"))
    last = points.agg(F.max("ts").alias("last_collection_at"))
    row = rp.one_row([services, jobs, failing, outbox, spend, last])
    return row.select(*[F.col(c).cast("long").alias(c) for c in ["services", "jobs", "failing_jobs", "open_alerts", "critical_alerts"]],
                      "spend_7d", "last_collection_at")


def service_board(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per service: latest gauges and last-day totals, rate recomputed from the sums."""
    ctx = Ctx(spark, root, as_of)
    a = as_of_ts(ctx.as_of)
    h = alerts.health_rows(ctx)
    day = (F.col("hour") >= a - F.expr("INTERVAL 24 HOURS")) & (F.col("hour") < a)
    agg = h.groupBy("service_name").agg(
        F.max_by(F.struct("hour", "p95_latency_ms", "instance_count"), "hour").alias("l"),
        F.coalesce(F.sum(F.when(day, F.col("request_count"))), F.lit(0)).cast("long").alias("requests"),
        F.coalesce(F.sum(F.when(day, F.col("error_count"))), F.lit(0)).cast("long").alias("errors"),
        F.coalesce(F.sum(F.when(day, F.col("error_log_count"))), F.lit(0)).cast("long").alias("error_logs"),
        F.max(F.when(day, F.col("p95_latency_ms"))).alias("worst_p95_ms"),
        F.coalesce(F.max(F.when(day, F.col("bad_endpoint_count") > 0)), F.lit(False)).alias("any_bad_endpoint"),
    )
    rate = F.when(F.col("requests") > 0, F.round(F.col("errors") * 100.0 / F.col("requests"), 2)).otherwise(F.lit(0.0))
    return agg.select("service_name", F.col("l.hour").alias("latest_hour"), F.col("l.p95_latency_ms").alias("p95_latency_ms"),
                      F.col("l.instance_count").alias("instance_count"), "requests", "errors", "error_logs",
                      rate.alias("error_rate_pct"), "worst_p95_ms", "any_bad_endpoint")


def job_board(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Latest state of each job beside the enabled schedules that trigger it."""
    ctx = Ctx(spark, root, as_of)
    status = telemetry.job_status_rows(ctx)
    sched = telemetry.schedule_rows(ctx).filter((F.col("state") == "ENABLED") & F.col("target_name").isNotNull()).groupBy(
        F.col("target_name").alias("job_name")).agg(F.sort_array(F.collect_list("scheduler_name")).alias("schedules"))
    j = status.join(sched, "job_name", "left")
    return j.select("job_name", "job_status", "last_execution_at", "duration_ms",
                    F.coalesce("schedules", F.array().cast("array<string>")).alias("schedules"))


def provider_board(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Latest known status of every vendor."""
    ctx = Ctx(spark, root, as_of)
    p = ctx.table("vendor_payloads")
    pages = tm.provider_status(p).withColumn("reason", F.lit(None).cast("string"))
    probes = tm.account_status(p).select("provider", "polled_at", "overall_status",
                                         F.array().cast("array<string>").alias("affected_components"), "reason")
    latest = rp.latest_status_per_provider(pages.unionByName(probes), as_of_ts(ctx.as_of))
    return latest.select("provider", "overall_status", "polled_at", "affected_components", "reason")


def quality_summary(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One-row data-quality overview."""
    ctx = Ctx(spark, root, as_of)
    entries = catalog.catalog_entries(ctx)
    cat_row = entries.agg(F.count(F.lit(1)).alias("catalogued"),
                          F.count_if(F.col("review_status") == "needs_review").alias("in_review"))
    history = ctx.table("check_history")
    checked = history.select("database_name", "table_name").distinct().agg(F.count(F.lit(1)).alias("checked"))
    latest = checks.latest_check_per_target(history, ctx.as_of).filter(F.col("check_type") == "freshness")
    data_status = F.get_json_object("observed", "$.data.status")
    data_late = data_status.isin("stale", "dead")
    fresh = latest.agg(
        F.count_if(F.col("status") == "ok").alias("fresh"),
        F.count_if((F.col("status") != "ok") & ~F.coalesce(data_late, F.lit(False))).alias("sync_late"),
        F.count_if(F.coalesce(data_late, F.lit(False))).alias("data_late"),
    )
    rules = checks.promote_rules(history.filter(F.col("run_ts") <= as_of_ts(ctx.as_of))).agg(
        F.count_if(F.col("status") == "active").alias("active_rules"))
    targets = catalog.derive_target_rows(ctx).agg(F.count(F.lit(1)).alias("targets"))
    incs = alerts.incident_rows(ctx)
    open_n = incs.agg(F.count_if(F.col("resolved_at").isNull()).alias("open_incidents"))
    rolled = inc.incident_rollup(incs).agg(F.coalesce(F.sum("n_children"), F.lit(0)).alias("rolled_up"))
    row = rp.one_row([cat_row, checked, fresh, rules, targets, open_n, rolled])
    cols = ["catalogued", "in_review", "checked", "fresh", "sync_late", "data_late", "active_rules", "targets",
            "open_incidents", "rolled_up"]
    return row.select(*[F.col(c).cast("long").alias(c) for c in cols])


def coverage_report(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per tracked segment column: value counts, last seen and coverage verdict."""
    ctx = Ctx(spark, root, as_of)
    state = ctx.table("segment_state")
    counts = state.groupBy("table_name", "variable").agg(
        F.count_if(F.col("lifecycle") == "active").cast("int").alias("active"),
        F.count_if(F.col("lifecycle") == "retired").cast("int").alias("retired"),
        F.max("last_seen").alias("last_seen"))
    cov = checks.segment_coverage(state, quality.observed_segment_values(ctx, state))
    return counts.join(cov, ["table_name", "variable"], "left").select(
        "table_name", "variable", "active", "retired", "last_seen", "status", "missing", "missing_values")


def reconciliation_report(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each reconciliation rule with its latest verdict and compared totals."""
    ctx = Ctx(spark, root, as_of)
    h = ctx.table("check_history").filter(F.col("check_type") == "reconciliation")
    latest = checks.latest_check_per_target(h.withColumn("variable", F.col("rule_id")), ctx.as_of)
    has_error = F.get_json_object("observed", "$.error").isNotNull()

    def num(path):
        return F.when(~has_error, F.get_json_object("observed", path).try_cast("double"))

    promo = checks.promote_rules(h.filter(F.col("run_ts") <= as_of_ts(ctx.as_of))).select("rule_id", F.col("status").alias("rule_status"))
    w = Window.partitionBy("rule_id").orderBy(F.desc("run_ts"), F.desc(status_rank("status")), "observed")
    one = latest.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    promo = promo.withColumnRenamed("rule_id", "p_rule_id")
    return one.join(promo, one["rule_id"].eqNullSafe(promo["p_rule_id"]), "left").select(
        "rule_id", "run_ts", "status", num("$.a").alias("a"), num("$.b").alias("b"), num("$.diff_pct").alias("diff_pct"), "rule_status")


def incident_feed(spark: SparkSession, root: str, as_of: str | None = None, limit: int = 200) -> DataFrame:
    """Incidents for display: open first, then newest."""
    ctx = Ctx(spark, root, as_of)
    incs = alerts.incident_rows(ctx)
    children = inc.incident_rollup(incs).select("database_name", F.explode("child_ids").alias("incident_id")).select(
        "incident_id", F.col("database_name").alias("parent_database"))
    order = [F.col("resolved_at").isNotNull(), F.desc("opened_at"), "incident_id"]
    top = incs.orderBy(*order).limit(limit).join(children, "incident_id", "left")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "incident_id", "database_name", "table_name", "variable", "check_type", "severity",
                         "opened_at", "resolved_at", "parent_database")


def freshness_board(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Both freshness systems side by side per CDC table, with a data badge."""
    ctx = Ctx(spark, root, as_of)
    q = quality.table_freshness(spark, root, ctx.as_of).select(
        "table_name", rp.as_verdict(F.col("status")).alias("quality_status"), rp.as_verdict(F.col("data_status")).alias("data_v"))
    ad = quality.adaptive_rows(ctx).select("table_name", rp.as_verdict(F.col("freshness_status")).alias("adaptive_status"))
    seg = quality.segment_freshness(spark, root, ctx.as_of).groupBy(F.lit("sales_cdc").alias("table_name")).agg(
        F.max(status_rank("status")).alias("seg_rank"), F.sort_array(F.collect_list("variable")).alias("segments"))
    parts = [q, ad, seg]
    cols = {f.name: f.dataType for p_ in parts for f in p_.schema.fields}
    union = None
    for p_ in parts:
        padded = p_.select(*[(F.col(c) if c in p_.columns else F.lit(None).cast(t)).alias(c) for c, t in cols.items()])
        union = padded if union is None else union.unionByName(padded)
    j = union.groupBy("table_name").agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols if c != "table_name"])
    seg_status = status_of_rank(F.col("seg_rank"))
    badge = worse_status(F.col("data_v"), seg_status)
    mismatch = F.col("quality_status").isNotNull() & F.col("adaptive_status").isNotNull() & (F.col("quality_status") != F.col("adaptive_status"))
    out = j.select("table_name", "quality_status", "adaptive_status", badge.alias("data_badge"),
                   F.coalesce("segments", F.array().cast("array<string>")).alias("segments"), mismatch.alias("mismatch"))
    w = Window.orderBy(F.desc("mismatch"), "table_name")
    return out.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "table_name", "quality_status", "adaptive_status", "data_badge", "segments", "mismatch")
