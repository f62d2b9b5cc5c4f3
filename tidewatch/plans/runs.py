"""Scheduled runs: each composes the jobs of one schedule, stores what later runs build on and returns the main result.

``store`` is the folder of the stored tables.  Runs that share it accumulate histories and update the same catalog, registry
and health tables, and a repeated run changes nothing.  Without it a run starts from empty tables in a new folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.functions.common import as_of_ts
from tidewatch.operators import catalog as cat
from tidewatch.operators import catalog_edits as edits
from tidewatch.operators import costs as cs
from tidewatch.operators import hosts
from tidewatch.operators import incidents as inc
from tidewatch.operators import registry as reg
from tidewatch.operators import telemetry as tm
from tidewatch.operators.targets import check_targets
from tidewatch.plans import alerts, catalog, quality, telemetry
from tidewatch.plans.context import Ctx
from tidewatch.session import run_folder
from tidewatch.sources.stored import StoredTables

HISTORY_COLUMNS = ["run_ts", "database_name", "table_name", "variable", "check_type", "status", "observed", "rule_id"]


#: Tables of the monitored ``mirror`` database.
MIRROR_TABLES = ("sales_cdc", "order_cdc", "log_entries")


def stored_tables(ctx: Ctx, job: str, store: str | None) -> StoredTables:
    return StoredTables(ctx.spark, store or run_folder(ctx.spark, job))


def _save(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = posixpath.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def verdict_rows(ctx: Ctx) -> DataFrame:
    """This run's check verdicts in the history shape (without ``run_ts``)."""
    spark, root, a = ctx.spark, ctx.root, ctx.as_of
    db = F.lit("mirror")
    fresh = quality.table_freshness(spark, root, a).select(
        db.alias("database_name"), "table_name", F.lit("").alias("variable"), F.lit("freshness").alias("check_type"), "status",
        F.to_json(F.struct(F.struct(F.col("sync_age_hours").alias("age_hours"), F.col("sync_status").alias("status")).alias("sync"),
                           F.struct(F.col("data_age_hours").alias("age_hours"), F.col("data_status").alias("status")).alias("data"))).alias("observed"),
        F.lit(None).cast("string").alias("rule_id"))
    listing = ctx.table("warehouse_columns")
    volume = cat.volume_drop(listing).select(
        "database_name", "table_name", F.lit("").alias("variable"), F.lit("volume").alias("check_type"), "status",
        F.to_json(F.struct(F.col("current").alias("row_count"), "drop_pct")).alias("observed"), F.lit(None).cast("string").alias("rule_id"))
    drift = cat.schema_drift(listing).select(
        "database_name", "table_name", F.lit("").alias("variable"), F.lit("schema_drift").alias("check_type"), "status",
        F.to_json(F.struct("old_hash", "new_hash")).alias("observed"), F.lit(None).cast("string").alias("rule_id"))
    cov = quality.segment_coverage(spark, root, a).select(
        db.alias("database_name"), "table_name", "variable", F.lit("coverage").alias("check_type"), "status",
        F.to_json(F.struct("expected", "missing", "missing_values")).alias("observed"), F.lit(None).cast("string").alias("rule_id"))
    seg = quality.segment_freshness(spark, root, a).select(
        db.alias("database_name"), F.lit("sales_cdc").alias("table_name"), "variable", F.lit("variable_freshness").alias("check_type"),
        "status", F.to_json(F.struct(F.size("stale_values").alias("stale"), F.size("dead_values").alias("dead"))).alias("observed"),
        F.lit(None).cast("string").alias("rule_id"))
    rec = quality.reconcile_totals(spark, root, a).select(
        db.alias("database_name"), F.lit("sales_cdc").alias("table_name"), F.lit("").alias("variable"),
        F.lit("reconciliation").alias("check_type"), "status", F.to_json(F.struct("a", "b", "diff_pct")).alias("observed"), "rule_id")
    return reduce(lambda x, y: x.unionByName(y), [fresh, volume, drift, cov, seg, rec])


def recorded_checks(ctx: Ctx, tables: StoredTables) -> DataFrame:
    """The given check history and the verdicts that runs stored since."""
    given = ctx.table("check_history").select(*HISTORY_COLUMNS)
    return given.unionByName(tables.read("check_history", given.schema))


def record_checks(ctx: Ctx, tables: StoredTables, verdicts: DataFrame) -> None:
    """Store this run's verdicts beside the given history, which is neither copied nor changed."""
    given = ctx.table("check_history").where(F.col("run_ts") == as_of_ts(ctx.as_of)).select(*HISTORY_COLUMNS[1:])
    tables.append_run("check_history", verdicts.select(*HISTORY_COLUMNS[1:]).subtract(given), ctx.as_of)


def append_check_history(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Append this run's verdicts to the check history and report rows per run date."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "append_check_history", store)
    record_checks(ctx, tables, verdict_rows(ctx))
    return recorded_checks(ctx, tables).groupBy(F.to_date("run_ts").alias("run_date")).agg(F.count(F.lit(1)).alias("rows"))


def quality_check_run(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Run every quality check, append the verdicts to the history, and return the
    incidents opened or resolved by this run together with their alerts."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "quality_check_run", store)
    record_checks(ctx, tables, verdict_rows(ctx))
    a = as_of_ts(ctx.as_of)
    incidents = inc.incident_lifecycle(recorded_checks(ctx, tables).where(F.col("run_ts") <= a))
    touched = incidents.filter((F.col("opened_at") == a) | (F.col("resolved_at") == a))
    alerts_ = inc.incident_alerts(incidents.filter(F.col("opened_at") == a)).select("incident_id", "alert_id")
    return touched.join(alerts_, "incident_id", "left")


def target_check_run(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Check every table that an active monitor target names, by the target's own key, time columns and cadence."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "target_check_run", store)

    def open_table(database: str, table: str) -> DataFrame:
        if database != "mirror" or table not in MIRROR_TABLES:
            raise LookupError(f"{database}.{table}")
        return ctx.table(table)

    targets = ctx.table("monitor_targets").where("status = 'active' AND variable = ''").distinct().collect()
    verdicts = _save(check_targets(spark, targets, open_table, ctx.as_of), run_folder(spark, "target_check_run"), "verdicts")
    record_checks(ctx, tables, verdicts.select(
        "database_name", "table_name", F.lit("").alias("variable"), F.lit("target").alias("check_type"), "status",
        F.to_json(F.struct("row_count", "last_sync_at", "last_event_at", "error")).alias("observed"),
        F.lit(None).cast("string").alias("rule_id")))
    return verdicts


def discovery_run(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """List tables, diff schemas, build and elect the catalog, refresh targets,
    segment values and rules; returns the elected catalog."""
    ctx = Ctx(spark, root, as_of)
    folder = run_folder(spark, "discovery_run")
    _save(cat.catalog_diff(ctx.table("warehouse_columns")), folder, "catalog_diff")
    elected = _save(cat.elect_authority(catalog.catalog_entries(ctx)), folder, "catalog")
    _save(catalog.derive_target_rows(ctx), folder, "targets")
    _save(catalog.segment_value_lifecycle(spark, root, ctx.as_of), folder, "segment_values")
    _save(catalog.rule_rows(ctx), folder, "rules")
    return elected


def resolver_run(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Apply adjudicator answers, then re-elect authorities of the concepts that they touch, those left behind included."""
    ctx = Ctx(spark, root, as_of)
    return resolved_catalog(catalog.catalog_entries(ctx), cat.parse_annotations(ctx.table("annotations")))


def resolved_catalog(entries: DataFrame, parsed: DataFrame) -> DataFrame:
    answers = cat.apply_adjudications(entries, parsed).drop("applied", "note")
    answered = [c for c in answers.columns if c not in cat.TABLE_KEY]
    both = entries.join(answers.select(*cat.TABLE_KEY, F.struct(*answered).alias("answer")), cat.TABLE_KEY, "left")
    changed = F.col("answer").isNotNull()
    touched = both.where(changed).select(F.explode(F.array("concept", "answer.concept")).alias("concept")).distinct()
    merged = both.select(*[F.when(changed, F.col(f"answer.{c}")).otherwise(F.col(c)).alias(c) if c in answered else F.col(c)
                           for c in entries.columns])
    elected = cat.elect_authority(merged.join(touched, "concept", "left_semi"))
    return elected.select(*cat.TABLE_KEY, "concept", "review_status", "authoritative", "use_instead", "conflict_type")


def freshness_collection_run(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Freshness snapshot of every watched CDC table, appended to the freshness history, which it returns."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "freshness_collection_run", store)
    watched = cat.watchlist_discovery(ctx.table("warehouse_columns"))
    rows = quality.adaptive_rows(ctx).withColumn("database_name", F.lit("mirror"))
    rows = rows.join(watched.select("database_name", "table_name"), ["database_name", "table_name"], "left_semi")
    tables.append_run("freshness_history", rows.drop("checked_at"), ctx.as_of, "checked_at", "checked_date")
    return tables.read("freshness_history", rows.schema)


def adaptive_freshness(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """The older sync-based freshness verdict of each CDC table, appended to the freshness history."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "adaptive_freshness", store)
    rows = quality.adaptive_rows(ctx)
    named = rows.withColumn("database_name", F.lit("mirror")).drop("checked_at")
    tables.append_run("freshness_history", named, ctx.as_of, "checked_at", "checked_date")
    return tables.read("freshness_history", rows.schema).where(F.col("checked_at") == as_of_ts(ctx.as_of))


def telemetry_collection_run(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Hourly service-health rows of the last 30 days, merged into the health table, which it returns."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "telemetry_collection_run", store)
    rows = alerts.health_rows(ctx)
    tables.upsert("service_health", rows.withColumn("day", F.to_date("hour")), alerts.HEALTH_KEY, "day")
    return tables.read("service_health", rows.schema)


def host_collection_run(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Hourly health of every host, merged into the host health table; running hosts that are new are registered."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "host_collection_run", store)
    rows = hosts.host_health(ctx.table("host_listing"), ctx.table("metric_points"))
    tables.upsert("host_health", rows.withColumn("day", F.to_date("hour")), ["instance_id", "hour"], "day")
    health = tables.read("host_health", rows.schema)
    registry = tables.read("registry", _schema(reg.REGISTRY_SCHEMA))
    tables.upsert("registry", reg.unknown_entries(registry, hosts.running_hosts(health), "host"), reg.REGISTRY_KEY, "kind")
    return health


def anomaly_detection_run(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Run the eight detectors at ``as_of``, drop repeats of alerts stored in the previous four hours and store the rest."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "anomaly_detection_run", store)
    a = as_of_ts(ctx.as_of)
    found = alerts.anomaly_alerts(ctx)
    stored = tables.read("alerts", found.schema)
    recent = stored.where((F.col("fired_at") < a) & (F.col("fired_at") > a - F.expr("INTERVAL 4 HOURS")))
    tables.append_run("alerts", found.join(recent, ["alert_type", "subject"], "left_anti").drop("fired_at"), ctx.as_of, "fired_at", "fired_date")
    return tables.read("alerts", found.schema).where(F.col("fired_at") == a)


def alert_delivery_run(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Select recent alerts that no earlier run delivered, attach vendor status and stamp delivery."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "alert_delivery_run", store)
    outbox = inc.alert_outbox(alerts.detector_alerts(ctx), alerts.vendor_statuses(ctx), ctx.as_of).withColumn("ack_by", F.lit("alerter"))
    schema = outbox.withColumn("acknowledged_at", as_of_ts(ctx.as_of)).schema
    earlier = tables.read("deliveries", schema).where(F.col("acknowledged_at") < as_of_ts(ctx.as_of))
    new = outbox.join(earlier, ["alert_type", "subject", "fired_at"], "left_anti").select(*outbox.columns)
    tables.append_run("deliveries", new, ctx.as_of, "acknowledged_at", "delivery_date")
    return tables.read("deliveries", schema).where(F.col("acknowledged_at") == as_of_ts(ctx.as_of))


def acknowledge_alerts(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None,
                       manual: DataFrame | None = None) -> DataFrame:
    """Incident alerts with the time and actor of their first acknowledgement.

    ``manual`` holds people's acknowledgements ``(alert_id, acked_at, actor)``.  Every alert without one is delivered now, which
    acknowledges it.  What an earlier run stored is never replaced."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "acknowledge_alerts", store)
    a = as_of_ts(ctx.as_of)
    raised = inc.incident_alerts(alerts.incident_rows(ctx)).where(F.col("fired_at") <= a).drop("table_name", "observed")
    schema = _schema("alert_id string, acked_at timestamp, actor string")
    open_alerts = raised.join(tables.read("acknowledgements", schema), "alert_id", "left_anti")
    acks = open_alerts.select("alert_id", a.alias("acked_at"), F.lit("alerter").alias("actor"))
    if manual is not None:
        made = manual.select(*schema.names).where(F.col("acked_at") <= a)
        acks = acks.unionByName(made.join(open_alerts, "alert_id", "left_semi"))
    first = acks.groupBy("alert_id").agg(F.min(F.struct("acked_at", "actor")).alias("first")).select("alert_id", "first.*")
    tables.upsert("acknowledgements", first.withColumn("day", F.to_date("acked_at")), ["alert_id"], "day")
    return inc.acknowledge_alerts(raised, tables.read("acknowledgements", schema))


def cost_collection_run(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Roll costs, attach budgets, upsert the daily cost table and raise cost alerts."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "cost_collection_run", store)
    rows = alerts.projected_costs(ctx)
    tables.upsert("daily_costs", rows.withColumn("month", F.trunc("day", "month")), ["source", "resource", "day"], "month")
    costs = tables.read("daily_costs", rows.schema)
    spikes = cs.cost_spike(costs).filter(F.col("day") == F.date_sub(F.to_date(as_of_ts(ctx.as_of)), 1)).select(
        "alert_type", "severity", "source", "resource")
    burn = cs.budget_burn(costs, ctx.as_of).select("alert_type", "severity", "source", "resource")
    return spikes.unionByName(burn)


def scheduler_status_run(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Scheduler listing with targets, last attempt and the missed flag."""
    ctx = Ctx(spark, root, as_of)
    listing = telemetry.schedule_rows(ctx).select("scheduler_name", "schedule", "time_zone", "target_type", "target_name",
                                                  "state", "region", "last_attempt", "last_attempt_at", "checked_at")
    missed = telemetry.missed_schedule_rows(ctx).select("scheduler_name", "next_due", "missed")
    return listing.join(missed, "scheduler_name", "left").withColumn("missed", F.coalesce("missed", F.lit(False)))


def provider_poll_run(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Provider status rows from every status, incident and key-probe poll."""
    ctx = Ctx(spark, root, as_of)
    p = ctx.table("vendor_payloads").filter(F.col("fetched_at") <= as_of_ts(ctx.as_of))
    pages = tm.provider_status(p).withColumn("reason", F.lit(None).cast("string"))
    probes = tm.account_status(p).select("provider", "polled_at", "overall_status",
                                         F.array().cast("array<string>").alias("affected_components"), "reason")
    return pages.unionByName(probes)


def registry_sync(spark: SparkSession, root: str, as_of: str | None = None, complete: bool = True, store: str | None = None) -> DataFrame:
    """Bring the stored registry up to date with the services and jobs seen in the last day and with the scheduler's listing."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "registry_sync", store)
    a = as_of_ts(ctx.as_of)
    in_last_day = lambda ts: (F.col(ts) >= a - F.expr("INTERVAL 24 HOURS")) & (F.col(ts) < a)
    listed = lambda df, kind, name, active: df.select(F.lit(kind).alias("kind"), F.col(name).alias("name"), active.alias("active"))
    points = ctx.table("metric_points").where(F.col("metric").isin(*tm.REQUEST_METRICS) & in_last_day("ts"))
    listing = (listed(points, "service", "service_name", F.lit(True))
               .unionByName(listed(ctx.table("job_runs").where(in_last_day("create_time")), "job", "job_name", F.lit(True)))
               .unionByName(listed(ctx.table("job_schedules"), "schedule", "scheduler_name", F.col("state") == "ENABLED")))
    synced = _save(reg.synced_registry(tables.read("registry", _schema(reg.REGISTRY_SCHEMA)), listing, complete),
                   run_folder(spark, "registry_sync"), "registry")
    tables.upsert("registry", synced.select("name", "active", "kind"), reg.REGISTRY_KEY, "kind")
    return synced


def classified_tables(ctx: Ctx) -> DataFrame:
    """New catalog entries in the shape of the stored catalog."""
    fingerprints = cat.fingerprint_pair(ctx.table("warehouse_columns")).select(*cat.TABLE_KEY, F.col("new_hash").alias("structure_hash"))
    return catalog.catalog_entries(ctx).join(fingerprints, cat.TABLE_KEY, "left").withColumns(
        {"event_date_column": F.lit(None).cast("string"), "pinned": F.lit(False)})


def merge_catalog(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Merge the current catalog entries into the stored catalog, which it returns, and add new source types to their vocabulary."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "merge_catalog", store)
    new = classified_tables(ctx)
    tables.upsert("catalog", edits.merge_entries(tables.read("catalog", new.schema), new), cat.TABLE_KEY, "database_name")
    merged = tables.read("catalog", new.schema)
    code = F.col("source_type")
    types = merged.where(code.isNotNull()).select(code, F.initcap(F.replace(code, F.lit("_"), F.lit(" "))).alias("label")).distinct()
    tables.append_run("source_types", types.join(tables.read("source_types", types.schema), "source_type", "left_anti"),
                      ctx.as_of, "added_at", "added_date")
    return merged


def apply_catalog_edits(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Apply people's confirmations, static marks and event-date choices, and store the edited entries as pinned."""
    ctx = Ctx(spark, root, as_of)
    tables = stored_tables(ctx, "apply_catalog_edits", store)
    new = classified_tables(ctx)
    stored = tables.read("catalog", new.schema).join(new, cat.TABLE_KEY, "left_semi")
    edited = edits.apply_edits(edits.merge_entries(stored, new), ctx.table("catalog_edits"), ctx.as_of)
    edited = _save(edited, run_folder(spark, "apply_catalog_edits"), "entries")
    tables.upsert("catalog", edited.where("pinned"), cat.TABLE_KEY, "database_name")
    return edited.select(*cat.TABLE_KEY, "review_status", "conflict_type", "is_static", "event_date_column", "pinned")
