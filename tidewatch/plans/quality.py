"""Data-quality jobs over the monitored CDC tables and the check history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.common import as_of_ts, parse_event_time, parse_measure
from tidewatch.operators import cdc, checks, profile
from tidewatch.plans.context import MONITORED, ORDERS, SALES, Ctx

#: Segment columns of the sales feed whose values are judged for freshness.
SALES_JUDGED_SEGMENTS = ("platform", "brand", "region", "category")
#: Segment columns whose freshness is reported (categories are product attributes).
SALES_REPORTED_SEGMENTS = ("platform", "brand", "region")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def live_rows(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Live (non-tombstone) and total rows per stored platform value of the sales feed."""
    ctx = Ctx(spark, root, as_of)
    return cdc.live_rows_by_value(ctx.monitored(SALES), "platform")


def normalize_event_time(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each distinct sales date text with the UTC time it parses to (NULL if it does not)."""
    ctx = Ctx(spark, root, as_of)
    return ctx.monitored(SALES).select("sales_date").distinct().select(
        "sales_date", parse_event_time(F.col("sales_date")).alias("event_ts")
    )


def normalize_measures(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each distinct net sales text with its numeric value (NULL unless a plain decimal)."""
    ctx = Ctx(spark, root, as_of)
    return ctx.monitored(SALES).select("net_sales").distinct().select(
        "net_sales", parse_measure(F.col("net_sales")).alias("value")
    )


def classify_age(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Freshness of every known segment value's last sighting against its cadence."""
    ctx = Ctx(spark, root, as_of)
    state = ctx.table("segment_state")
    tol = F.coalesce(F.col("expected_cadence_weeks"), F.lit(checks.DEFAULT_CADENCE_WEEKS))
    out = checks.age_rows(state, "last_seen", tol, ctx.as_of)
    return out.select("database_name", "table_name", "variable", "value", "age_hours", "freshness", "status")


def cdc_current_rows(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Current live keys of both CDC tables with their winning version."""
    ctx = Ctx(spark, root, as_of)
    sales = cdc.current_rows(ctx.monitored(SALES), SALES.spec, columns=[])
    orders = cdc.current_rows(ctx.monitored(ORDERS), ORDERS.spec, columns=[])
    return sales.select(F.lit("sales_cdc").alias("table_name"), "order_id", "line_no", "_peerdb_version").unionByName(
        orders.select(F.lit("order_cdc").alias("table_name"), "order_id", F.lit(None).cast("int").alias("line_no"),
                      "_peerdb_version")
    )


def dedup_count(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Row counts of both CDC tables under the full, key-only and no-dedup specs."""
    ctx = Ctx(spark, root, as_of)
    return _union([
        cdc.dedup_count(ctx.monitored(mt), mt.spec).select(F.lit(mt.table_name).alias("table_name"), "*")
        for mt in MONITORED
    ])


def dedup_sum(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Measure totals of both CDC tables over current live rows and over all live rows."""
    ctx = Ctx(spark, root, as_of)
    return _union([
        cdc.dedup_sum(ctx.monitored(mt), mt.spec, mt.measure_col()).select(F.lit(mt.table_name).alias("table_name"), "*")
        for mt in MONITORED
    ])


def table_write_stats(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Physical rows, last replication time and tombstones of each CDC table."""
    ctx = Ctx(spark, root, as_of)
    return _union([
        ctx.monitored(mt).agg(
            F.count(F.lit(1)).alias("physical_rows"),
            F.max("_peerdb_synced_at").alias("last_write_at"),
            F.count_if(F.col("_peerdb_is_deleted") == 1).alias("tombstones"),
        ).select(F.lit(mt.table_name).alias("table_name"), "*")
        for mt in MONITORED
    ])


def measure_profile(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Sum, range, mean, negatives and non-null count of each table's measure."""
    ctx = Ctx(spark, root, as_of)
    return _union([
        profile.measure_profile(ctx.monitored(mt), {mt.measure: mt.measure_col()}).select(
            F.lit(mt.table_name).alias("table_name"), "*")
        for mt in MONITORED
    ])


def date_profile(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Profiles of each table's event-time and sync columns on live rows."""
    ctx = Ctx(spark, root, as_of)
    frames = []
    for mt in MONITORED:
        df = cdc.live_rows(ctx.monitored(mt))
        cands = {mt.event_time: mt.event_ts(), "_peerdb_synced_at": F.col("_peerdb_synced_at")}
        frames.append(profile.date_profile(df, cands, ctx.as_of).select(F.lit(mt.table_name).alias("table_name"), "*"))
    return _union(frames)


def _recent_live(ctx: Ctx, mt, days: int = profile.LOOKBACK_DAYS) -> DataFrame:
    df = cdc.live_rows(ctx.monitored(mt))
    return df.filter(profile.within_lookback(mt.event_ts(), ctx.as_of, days))


def segment_profile(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Exact distinct counts of text columns on recent live rows, with top values of
    segment-sized columns."""
    ctx = Ctx(spark, root, as_of)
    frames = []
    for mt in MONITORED:
        cols = {c: F.col(c) for c in mt.segments}
        frames.append(profile.segment_profile(_recent_live(ctx, mt), cols).select(
            F.lit(mt.table_name).alias("table_name"), "column_name", F.col("n_distinct").cast("long"), "top_values"))
    return _union(frames)


def low_cardinality_samples(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Value samples of the sales feed's low-cardinality text columns over the last year."""
    ctx = Ctx(spark, root, as_of)
    df = ctx.monitored(SALES).filter(profile.within_lookback(SALES.event_ts(), ctx.as_of, profile.LOOKBACK_DAYS))
    return profile.low_cardinality_samples(df, {c: F.col(c) for c in SALES.segments})


def approx_column_cardinality(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Approximate distinct counts of every column of both CDC tables."""
    ctx = Ctx(spark, root, as_of)
    return _union([
        profile.approx_cardinality(ctx.monitored(mt)).select(F.lit(mt.table_name).alias("table_name"), "*")
        for mt in MONITORED
    ])


def infer_cadence(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Learned reporting cadence of each sales segment value over the last 180 days."""
    ctx = Ctx(spark, root, as_of)
    df = cdc.live_rows(ctx.monitored(SALES))
    return profile.infer_cadence(df, SALES.event_ts(), {c: F.col(c) for c in ("platform", "region", "brand", "category")}, ctx.as_of)


def table_freshness(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Sync and business-data freshness of each CDC table; the worse wins."""
    ctx = Ctx(spark, root, as_of)
    stats = _union([checks.freshness_stats(ctx.monitored(mt), mt.table_name, mt.event_ts()) for mt in MONITORED])
    return checks.table_freshness(stats, ctx.as_of)


def adaptive_rows(ctx: Ctx) -> DataFrame:
    """The older sync-based freshness verdict of each CDC table."""
    stats = _union([checks.adaptive_stats(ctx.monitored(mt), mt.table_name, ctx.as_of) for mt in MONITORED])
    return checks.adaptive_freshness(stats, ctx.as_of)


def observed_segment_values(ctx: Ctx, state: DataFrame) -> DataFrame:
    """Distinct ``(table_name, variable, value)`` of live rows for the columns that ``state`` tracks."""
    known = {tuple(row) for row in state.select("table_name", "variable").distinct().collect()}
    frames = [ctx.spark.createDataFrame([], "table_name string, variable string, value string")]
    for mt in MONITORED:
        df = ctx.monitored(mt)
        tracked = [c for c in mt.segments if (mt.table_name, c) in known and c in df.columns]
        if not tracked:
            continue
        cols = {c: F.col(c) for c in tracked}
        vals = profile.unpivot_values(cdc.live_rows(df), cols, name="variable").distinct()
        frames.append(vals.select(F.lit(mt.table_name).alias("table_name"), "variable", "value"))
    return _union(frames)


def segment_coverage(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Active expected segment values that no live row carries any more."""
    ctx = Ctx(spark, root, as_of)
    state = ctx.table("segment_state")
    return checks.segment_coverage(state, observed_segment_values(ctx, state))


def sales_segment_last_seen(ctx: Ctx, variables=SALES_JUDGED_SEGMENTS) -> DataFrame:
    """``(variable, value_key, last_seen)``: newest live event time per folded value."""
    df = cdc.live_rows(ctx.monitored(SALES)).withColumn("__ts", SALES.event_ts())
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), checks.segment_key(F.col(v)).alias("value_key")) for v in variables])
    return (
        df.select("__ts", F.inline(pairs))
        .filter(F.col("value_key").isNotNull())
        .groupBy("variable", "value_key")
        .agg(F.max("__ts").alias("last_seen"))
    )


def sales_segment_state(ctx: Ctx, variables=SALES_JUDGED_SEGMENTS) -> DataFrame:
    st = ctx.table("segment_state").filter(
        (F.col("table_name") == SALES.table_name) & F.col("variable").isin(*variables)
    )
    return st.select(
        "variable",
        checks.segment_key(F.col("value")).alias("value_key"),
        F.col("last_seen").alias("state_last_seen"),
        "lifecycle",
        "expected_cadence_weeks",
    )


def judge_segment_values(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Recency verdict of every sales segment value, tolerating shared batches."""
    ctx = Ctx(spark, root, as_of)
    return checks.judge_segment_values(sales_segment_last_seen(ctx), sales_segment_state(ctx), ctx.as_of)


def segment_freshness(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One freshness verdict per reported sales segment column."""
    ctx = Ctx(spark, root, as_of)
    judged = checks.judge_segment_values(sales_segment_last_seen(ctx), sales_segment_state(ctx), ctx.as_of)
    return checks.segment_freshness(judged.filter(F.col("variable").isin(*SALES_REPORTED_SEGMENTS)))


def reconcile_segments(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Do the sales rows split over each segment column add back up to the total?"""
    ctx = Ctx(spark, root, as_of)
    variables = ("platform", "brand", "region")
    cur = cdc.current_rows(ctx.monitored(SALES), SALES.spec, columns=list(variables))
    totals = cur.agg(
        F.count(F.lit(1)).alias("table_total"),
        *[F.count_if(checks.not_blank(F.col(v))).alias(v) for v in variables],
    )
    rows = totals.select(
        "table_total",
        F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("segment_total")) for v in variables])),
    )
    diff, status = checks.reconcile_pair(
        F.col("segment_total").cast("double"), F.col("table_total").cast("double"),
        F.lit("a≈b"), F.lit(1.0), F.lit("observe"))
    return rows.select("variable", F.col("segment_total").cast("long"), F.col("table_total").cast("long"),
                       diff.alias("diff_pct"), status.alias("status"))


def reconcile_subset(spark: SparkSession, root: str, as_of: str | None = None, sample: int = 20) -> DataFrame:
    """Referential integrity of sales lines against order headers: the count
    comparison as traditionally run, and the real orphan keys."""
    ctx = Ctx(spark, root, as_of)
    lines = cdc.current_rows(ctx.monitored(SALES), SALES.spec, columns=[]).select("order_id").distinct()
    headers = cdc.current_rows(ctx.monitored(ORDERS), ORDERS.spec, columns=[]).select("order_id")
    orphans = lines.join(headers, "order_id", "left_anti")
    samples = orphans.orderBy("order_id").limit(sample).select(F.col("order_id").alias("sample"))
    parts = [
        lines.agg(F.count(F.lit(1)).alias("a")),
        headers.agg(F.count(F.lit(1)).alias("b")),
        orphans.agg(F.count(F.lit(1)).alias("orphans")),
        samples,
    ]
    typed = {"a": "bigint", "b": "bigint", "orphans": "bigint", "sample": "bigint"}
    union = None
    for part in parts:
        padded = part.select(*[(F.col(c) if c in part.columns else F.lit(None).cast(t)).alias(c) for c, t in typed.items()])
        union = padded if union is None else union.unionByName(padded)
    row = union.agg(F.max("a").alias("a"), F.max("b").alias("b"), F.max("orphans").alias("orphans"),
                    F.sort_array(F.collect_list("sample")).alias("sample_orphans"))
    a, b = F.col("a"), F.col("b")
    return row.select(
        a, b,
        F.when(b == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), (a - b) * 100.0 / b)).alias("count_diff_pct"),
        F.when(a <= b, "ok").otherwise("warn").alias("count_status"),
        "orphans",
        F.when(F.col("orphans") == 0, "ok").otherwise("warn").alias("orphan_status"),
        "sample_orphans",
    )


#: Reconciliation rules between the two CDC tables: (rule_id, direction, tolerance %, mode).
DEFAULT_TOTAL_RULES = [
    ("amount_observe", "a≈b", 5.0, "observe"),
    ("amount_active", "a≈b", 1.0, "active"),
    ("orders_muted", "a≈b", 5.0, "muted"),
]


def reconcile_totals(spark: SparkSession, root: str, as_of: str | None = None, rules=None) -> DataFrame:
    """Deduplicated sales total against deduplicated order total, per rule."""
    ctx = Ctx(spark, root, as_of)
    rules = rules or DEFAULT_TOTAL_RULES
    rule_df = spark.createDataFrame(
        [(r, "sales_cdc", "order_cdc", d, float(t), m) for r, d, t, m in rules],
        "rule_id string, source_a string, source_b string, direction string, tolerance_pct double, status string",
    )
    totals = _union([
        cdc.live_total(ctx.monitored(mt), mt.spec, mt.measure_col()).select(F.lit(mt.table_name).alias("source"), "total")
        for mt in MONITORED
    ])
    return checks.reconcile_totals(rule_df, totals)


def promote_rules(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Promotion state of each reconciliation rule from its run history."""
    ctx = Ctx(spark, root, as_of)
    h = ctx.table("check_history").filter(F.col("run_ts") <= as_of_ts(ctx.as_of))
    return checks.promote_rules(h)


def latest_check_per_target(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Latest recorded verdict for each check of each target."""
    ctx = Ctx(spark, root, as_of)
    return checks.latest_check_per_target(ctx.table("check_history"), ctx.as_of)


def volume_drop_history(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Volume check from recorded history: latest row count against the one before."""
    ctx = Ctx(spark, root, as_of)
    h = ctx.table("check_history").filter((F.col("check_type") == "volume") & (F.col("run_ts") <= as_of_ts(ctx.as_of)))
    rc = F.get_json_object("observed", "$.row_count")
    h = h.filter(rc.rlike(r"^-?\d+$")).dropDuplicates().withColumn("row_count", rc.cast("long"))
    keys = ["database_name", "table_name"]
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.desc("run_ts"), F.desc("row_count"))
    top2 = h.withColumn("rn", F.row_number().over(w)).filter("rn <= 2")
    pairs = top2.groupBy(*keys).agg(
        F.max(F.when(F.col("rn") == 1, F.col("row_count"))).alias("current"),
        F.max(F.when(F.col("rn") == 2, F.col("row_count"))).alias("previous"),
    )
    drop, status = checks.volume_verdict(F.col("previous"), F.col("current"))
    return pairs.select(*keys, "previous", "current", drop.alias("drop_pct"), status.alias("status"))


def segment_cadence_drift(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Segment values whose recent gaps moved well away from their learned cadence, before they go stale."""
    ctx = Ctx(spark, root, as_of)
    segments = {c: F.col(c) for c in ("platform", "region", "brand", "category")}
    gaps = profile.active_day_gaps(cdc.live_rows(ctx.table("sales_cdc")), SALES.event_ts(), segments, ctx.as_of)
    return profile.cadence_drift(gaps, ctx.as_of)


def freshness_history_trend(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Share of freshness runs in each status per table over the last 30 days."""
    ctx = Ctx(spark, root, as_of)
    return checks.freshness_trend(ctx.table("freshness_history"), ctx.as_of)


def reconciliation_gaps(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Days and platforms on which sales lines and order headers disagree."""
    ctx = Ctx(spark, root, as_of)
    orders = ctx.table("order_cdc").withColumn("amount", F.nanvl(F.col("order_total"), F.lit(None).cast("double")))
    return cdc.reconciliation_gaps(orders, ctx.table("sales_cdc").withColumn("amount", parse_measure(F.col("net_sales"))))


def restated_sales(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """How far late and corrected rows moved each day's sales total since it was first known."""
    ctx = Ctx(spark, root, as_of)
    lines = ctx.table("sales_cdc").withColumns({"day": F.to_date(SALES.event_ts()), "amount": parse_measure(F.col("net_sales"))})
    return cdc.restated_totals(lines, SALES.spec, as_of_ts(ctx.as_of))


def partial_feed_loss(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Sales segment values that still report, but with far fewer rows than usual."""
    ctx = Ctx(spark, root, as_of)
    return checks.partial_feed_loss(cdc.live_rows(ctx.monitored(SALES)), SALES_JUDGED_SEGMENTS, SALES.event_ts(), ctx.as_of)
