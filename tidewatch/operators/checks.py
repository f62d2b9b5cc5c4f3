"""Data-quality checks: freshness, volume, schema drift, coverage, segment
freshness, reconciliation and rule promotion.

Each check reduces a table to a small aggregate (one row per table or per
segment value) with a partial aggregate, then judges it with column expressions.
History-based checks use windows partitioned by the check's own scope, whose
size is bounded by the number of runs of that scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.common import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    age_micros,
    as_of_ts,
    classify_age,
    fold_case,
    status_rank,
    strip_ws,
    utc_day,
    worse_status,
)
from tidewatch.operators.cdc import deleted_flag, latest_per_key, live_rows

#: Default tolerance when a segment has no learned cadence: one day, in weeks.
DEFAULT_CADENCE_WEEKS = 0.1428
#: Nothing is called stale or dead until it is this many days old.
FLOOR_DAYS = 3
#: Data with nothing newer than this many days is inactive, not dead.
LOOKBACK_DAYS = 365


def _round1(hours: Column) -> Column:
    return F.round(hours, 1)


def age_rows(df: DataFrame, ts_col: str, tolerance: Column, as_of, floor_days: float = FLOOR_DAYS) -> DataFrame:
    """Adds ``age_hours`` (half up, 1 decimal), ``freshness`` and ``status`` for ``ts_col``."""
    age = age_micros(as_of, F.col(ts_col))
    judged = classify_age(age, tolerance, floor_days)
    return df.withColumns(
        {
            "age_hours": _round1(age / float(MICROS_PER_HOUR)),
            "freshness": judged["freshness"],
            "status": judged["status"],
        }
    )


def table_freshness(stats: DataFrame, as_of, tolerance_weeks: float | Column = DEFAULT_CADENCE_WEEKS,
                    floor_days: float = FLOOR_DAYS, lookback_days: int = LOOKBACK_DAYS, keep: Sequence[str] = ("table_name",)) -> DataFrame:
    """Judge ``(table_name, sync_last, data_last)`` rows; ``keep`` names the columns that stay beside the verdicts.

    Sync and data ages each go through :func:`classify_age`; data that is NULL or
    older than ``lookback_days`` is ``inactive`` and not judged.  ``status`` is the
    worse of the judged verdicts (ok < warn < fail).
    """
    sync_age = age_micros(as_of, F.col("sync_last"))
    data_age = age_micros(as_of, F.col("data_last"))
    sync = classify_age(sync_age, tolerance_weeks, floor_days)
    data = classify_age(data_age, tolerance_weeks, floor_days)
    inactive = F.col("data_last").isNull() | (data_age > lookback_days * MICROS_PER_DAY)
    return stats.select(
        *keep,
        _round1(sync_age / float(MICROS_PER_HOUR)).alias("sync_age_hours"),
        sync["freshness"].alias("sync_status"),
        F.when(~inactive, _round1(data_age / float(MICROS_PER_HOUR))).alias("data_age_hours"),
        F.when(inactive, F.lit("inactive")).otherwise(data["freshness"]).alias("data_status"),
        worse_status(sync["status"], F.when(~inactive, data["status"])).alias("status"),
    )


def freshness_stats(df: DataFrame, table_name: str, event_ts: Column, synced_col: str = "_peerdb_synced_at",
                    delete_col: str = "_peerdb_is_deleted") -> DataFrame:
    """One row: last sync over all rows and newest event time over live rows."""
    return df.agg(
        F.max(synced_col).alias("sync_last"),
        F.max(F.when(deleted_flag(df, delete_col) == 0, event_ts)).alias("data_last"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def adaptive_stats(df: DataFrame, table_name: str, as_of, synced_col: str = "_peerdb_synced_at") -> DataFrame:
    """One row: last write, physical row count and active sync days in the last 21 days."""
    a = as_of_ts(as_of)
    ts = F.col(synced_col)
    return df.agg(
        F.max(ts).alias("last_write_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.when((ts >= a - F.expr("INTERVAL 21 DAYS")) & (ts < a), utc_day(ts))).cast("int").alias("active_days"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def adaptive_freshness(stats: DataFrame, as_of, cadence_minutes: int = 1560, weekly_minutes: int = 10080,
                       auto_discovered: bool = True) -> DataFrame:
    """The older freshness verdict: fresh within one cadence, stale within three,
    else dead; NULL or pre-1971 writes are dead.  Auto-discovered tables written on
    2..9 of the last 21 days get at least a weekly cadence.  No floor."""
    cadence = F.lit(cadence_minutes)
    if auto_discovered:
        cadence = F.when(F.col("active_days").between(2, 9), F.greatest(cadence, F.lit(weekly_minutes))).otherwise(cadence)
    age_min = age_micros(as_of, F.col("last_write_at")) / 60_000_000.0
    status = (
        F.when(F.col("last_write_at").isNull() | (F.year("last_write_at") <= 1970), "dead")
        .when(age_min <= cadence, "fresh")
        .when(age_min <= cadence * 3, "stale")
        .otherwise("dead")
    )
    return stats.select(
        "table_name",
        "last_write_at",
        F.col("row_count").cast("long"),
        "active_days",
        cadence.cast("int").alias("cadence_minutes"),
        status.alias("freshness_status"),
        as_of_ts(as_of).alias("checked_at"),
    )


def volume_verdict(previous: Column, current: Column) -> tuple[Column, Column]:
    """``(drop_pct, status)``: a drop of 30% or more fails, 5% or more warns; growth
    and a missing or zero baseline are ok with no percentage."""
    drop = F.when((previous > 0) & (current <= previous), (previous - current) * 100.0 / previous)
    status = F.when(drop >= 30, "fail").when(drop >= 5, "warn").otherwise("ok")
    return drop, status


def segment_coverage(state: DataFrame, observed: DataFrame, max_listed: int = 50) -> DataFrame:
    """Active expected values that no live row carries.

    ``state``: ``(table_name, variable, value, lifecycle)``; ``observed``: distinct
    ``(table_name, variable, value)`` of live rows.  Fail when missing reaches
    ``max(3, expected div 2)``, warn on any.  Lists the first ``max_listed`` missing
    values in binary order.
    """
    active = state.filter(F.col("lifecycle") == "active").select("table_name", "variable", "value").distinct()
    missing = active.join(observed, ["table_name", "variable", "value"], "left_anti")
    scopes = state.select("table_name", "variable").distinct()
    expected = active.groupBy("table_name", "variable").agg(F.count(F.lit(1)).cast("int").alias("expected"))
    w = Window.partitionBy("table_name", "variable").orderBy("value")
    miss = (
        missing.withColumn("rk", F.row_number().over(w))
        .groupBy("table_name", "variable")
        .agg(
            F.count(F.lit(1)).cast("int").alias("missing"),
            F.sort_array(F.collect_list(F.when(F.col("rk") <= max_listed, F.col("value")))).alias("missing_values"),
        )
    )
    out = scopes.join(expected, ["table_name", "variable"], "left").join(miss, ["table_name", "variable"], "left")
    expected_c = F.coalesce("expected", F.lit(0))
    missing_c = F.coalesce("missing", F.lit(0))
    return out.select(
        "table_name",
        "variable",
        expected_c.alias("expected"),
        missing_c.alias("missing"),
        F.coalesce("missing_values", F.array().cast("array<string>")).alias("missing_values"),
        F.when(missing_c >= F.greatest(F.lit(3), F.floor(expected_c / 2)), "fail")
        .when(missing_c >= 1, "warn")
        .otherwise("ok")
        .alias("status"),
    )


def judge_segment_values(last_seen: DataFrame, state: DataFrame, as_of,
                         default_cadence: float = DEFAULT_CADENCE_WEEKS, floor_days: float = FLOOR_DAYS,
                         lookback_days: int = LOOKBACK_DAYS, batch_days: int = 45, batch_peers: int = 3) -> DataFrame:
    """Judge each segment value's recency against its own cadence.

    ``last_seen``: ``(variable, value_key, last_seen)`` from live data, keys already
    case- and space-folded.  ``state``: ``(variable, value_key, state_last_seen,
    lifecycle, expected_cadence_weeks)``.  Steps: (1) unseen or older than the
    lookback is ``inactive``; (2) :func:`classify_age` on the age rounded to 0.1 h
    with a floor; (3) a late value at most ``batch_days`` old is ``in_batch`` when at
    least ``batch_peers`` judged values (itself included) were last seen within one
    calendar day of it; (4) a variable with no fresh or in-batch value has stopped.
    """
    tol = (
        state.groupBy("variable", "value_key")
        .agg(F.max_by("expected_cadence_weeks", F.struct("state_last_seen", "expected_cadence_weeks")).alias("tolerance"),
             F.max(F.col("lifecycle") == "active").alias("active"))
    )
    keys = (
        last_seen.join(tol, ["variable", "value_key"], "full_outer")
        .filter(F.col("last_seen").isNotNull() | F.coalesce("active", F.lit(False)))
    )
    tolerance = F.coalesce("tolerance", F.lit(default_cadence))
    age_us = age_micros(as_of, F.col("last_seen"))
    age_hours = F.round(age_us / float(MICROS_PER_HOUR), 1)
    inactive = F.col("last_seen").isNull() | (age_us > lookback_days * MICROS_PER_DAY)
    limit_h = F.greatest(tolerance * 7.0 * 24.0, F.lit(floor_days * 24.0))
    base = (
        F.when(inactive, "inactive")
        .when(F.col("age_hours") <= F.col("limit_h"), "fresh")
        .when(F.col("age_hours") <= F.col("limit_h") * 3, "stale")
        .otherwise("dead")
    )
    judged = keys.withColumns({"age_hours": age_hours, "limit_h": limit_h}).withColumn("base", base)
    judged = judged.withColumn("__day", F.when(F.col("base") != "inactive", F.unix_date(utc_day("last_seen"))))
    # Peers within one calendar day: counts per (variable, day), looked up for day-1..day+1
    # by an equi-join, so no task holds all values of a variable.
    per_day = judged.filter(F.col("__day").isNotNull()).groupBy("variable", "__day").agg(F.count(F.lit(1)).alias("n"))
    probes = judged.filter(F.col("__day").isNotNull()).select(
        "variable", "value_key", F.explode(F.array(F.col("__day") - 1, F.col("__day"), F.col("__day") + 1)).alias("__day"))
    peers = probes.join(per_day, ["variable", "__day"]).groupBy("variable", "value_key").agg(F.sum("n").alias("peers"))
    judged = judged.join(peers, ["variable", "value_key"], "left")
    in_batch = (
        F.col("base").isin("stale", "dead")
        & (F.col("age_hours") <= batch_days * 24.0)
        & (F.coalesce(F.col("peers"), F.lit(0)) >= batch_peers)
    )
    judged = judged.withColumn("in_batch", F.coalesce(in_batch, F.lit(False)))
    judged = judged.withColumn("verdict", F.when(F.col("in_batch"), "in_batch").otherwise(F.col("base")))
    live = judged.groupBy("variable").agg(F.max(F.col("verdict").isin("fresh", "in_batch")).alias("__live"))
    judged = judged.join(live, "variable").withColumn("stopped", ~F.col("__live"))
    return judged.select("variable", "value_key", "last_seen", "age_hours", "verdict", "in_batch", "stopped")


def segment_freshness(judged: DataFrame, max_listed: int = 50) -> DataFrame:
    """One verdict per segment column from its values' judgements.  The stale and dead
    lists keep the first ``max_listed`` values in binary order (ranked before gathering)."""
    late = F.col("verdict").isin("stale", "dead")
    w = Window.partitionBy("variable", "verdict").orderBy("value_key")
    ranked = judged.withColumn("__rk", F.when(late, F.row_number().over(w)))
    listed = F.col("__rk") <= max_listed
    agg = ranked.groupBy("variable").agg(
        F.count_if(F.col("verdict") != "inactive").cast("int").alias("judged"),
        F.count_if(late).cast("int").alias("late"),
        F.count_if(F.col("verdict") == "dead").alias("dead"),
        F.max("stopped").alias("stopped"),
        F.sort_array(F.collect_list(F.when(listed & (F.col("verdict") == "stale"), F.col("value_key")))).alias("stale_values"),
        F.sort_array(F.collect_list(F.when(listed & (F.col("verdict") == "dead"), F.col("value_key")))).alias("dead_values"),
    )
    pct = F.try_divide(F.col("late") * 100.0, F.col("judged"))
    status = (
        F.when((F.col("judged") == 0) | F.col("stopped") | (F.col("late") == 0), "ok")
        .when(((F.col("dead") > 0) & (pct >= 20)) | (pct >= 50), "fail")
        .otherwise("warn")
    )
    return agg.select("variable", "judged", "late", pct.alias("affected_pct"), "stale_values", "dead_values", status.alias("status"))


def partial_feed_loss(rows: DataFrame, segments: Sequence[str], event_ts: Column, as_of, synced_col: str = "_peerdb_synced_at") -> DataFrame:
    """Segment values whose row count of the last week fell against the median of the four weeks before.

    Each week counts only what was known when it ended, so rows that are still to come don't look like a loss.  All weeks and
    segments are counted in one aggregate; values without rows in most of the earlier weeks have no usual count and are left out."""
    week_us = 7 * MICROS_PER_DAY
    week = F.floor((age_micros(as_of, event_ts) - 1) / F.lit(week_us))
    known = rows.withColumn("__week", week).where(
        F.col("__week").between(0, 4) & (age_micros(as_of, F.col(synced_col)) > F.col("__week") * week_us))
    pairs = F.array(*[F.struct(F.lit(name).alias("variable"), segment_key(F.col(name)).alias("value_key")) for name in segments])
    counts = known.select("__week", F.inline(pairs)).where("value_key != ''").groupBy("variable", "value_key").agg(
        *[F.count_if(F.col("__week") == k).alias(f"week_{k}") for k in range(5)])
    earlier = [F.col(f"week_{k}") for k in range(1, 5)]
    median = (sum(earlier[1:], earlier[0]) - F.greatest(*earlier) - F.least(*earlier)) / 2
    judged = counts.withColumn("usual_rows", median).where("usual_rows > 0")
    drop = (F.col("usual_rows") - F.col("week_0")) * 100.0 / F.col("usual_rows")
    status = F.when(drop >= 30, "fail").when(drop >= 5, "warn").otherwise("ok")
    return judged.select("variable", "value_key", F.col("week_0").alias("current_rows"), "usual_rows", drop.alias("drop_pct"), status.alias("status"))


def reconcile_pair(a: Column, b: Column, direction: Column, tolerance: Column, mode: Column) -> tuple[Column, Column]:
    """``(diff_pct, status)`` of a rule: ``|a - b| / max(b, 1) * 100``; ``a≈b`` passes
    within tolerance, ``a≥b`` when a >= b, ``a≤b`` when a <= b.  A breach warns in
    observe mode and fails in active mode."""
    diff = F.abs(a - b) * 100.0 / F.greatest(b, F.lit(1.0))
    passed = (
        F.when(direction == "a≈b", diff <= tolerance)
        .when(direction == "a≥b", a >= b)
        .when(direction == "a≤b", a <= b)
        .otherwise(F.lit(False))
    )
    status = F.when(passed, "ok").when(mode == "active", "fail").otherwise("warn")
    return diff, status


def reconcile_totals(rules: DataFrame, totals: DataFrame) -> DataFrame:
    """Judge rules ``(rule_id, source_a, source_b, direction, tolerance_pct, status)``
    against ``totals (source, total)``.  Every source is computed once, however many
    rules use it; muted rules give no row."""
    t = totals
    joined = (
        rules.filter(F.col("status") != "muted")
        .join(t.select(F.col("source").alias("source_a"), F.col("total").alias("a")), "source_a", "left")
        .join(t.select(F.col("source").alias("source_b"), F.col("total").alias("b")), "source_b", "left")
    )
    diff, status = reconcile_pair(F.col("a"), F.col("b"), F.col("direction"), F.col("tolerance_pct"), F.col("status"))
    return joined.select("rule_id", "a", "b", diff.alias("diff_pct"), status.alias("status"))


def runs_of(history: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse check history to one run per scope and ``run_ts`` with the worst status."""
    return (
        history.dropDuplicates()
        .groupBy(*keys, "run_ts")
        .agg(F.max(status_rank("status")).alias("rank"))
    )


def promote_rules(history: DataFrame, needed: int = 3) -> DataFrame:
    """Promote a rule from observe to active after ``needed`` consecutive ok runs.

    The streak resets on any warn or fail; once active a rule stays active.
    """
    runs = runs_of(history.filter(F.col("check_type") == "reconciliation").select("rule_id", "run_ts", "status"), ["rule_id"])
    w = Window.partitionBy("rule_id").orderBy("run_ts")
    bad = (F.col("rank") > 0).cast("int")
    runs = runs.withColumn("grp", F.sum(bad).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    gw = Window.partitionBy("rule_id", "grp").orderBy("run_ts").rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.withColumn("streak", F.when(F.col("rank") > 0, 0).otherwise(F.count_if(F.col("rank") == 0).over(gw)))
    per_rule = runs.groupBy("rule_id").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.max_by("streak", "run_ts").alias("last_streak"),
        F.min(F.when(F.col("streak") == needed, F.col("run_ts"))).alias("promoted_at"),
    )
    promoted = F.col("promoted_at").isNotNull()
    return per_rule.select(
        "rule_id",
        "runs",
        F.when(promoted, F.lit(needed)).otherwise(F.col("last_streak")).cast("int").alias("stable_runs"),
        F.when(promoted, "active").otherwise("observe").alias("status"),
        "promoted_at",
    )


def latest_check_per_target(history: DataFrame, as_of) -> DataFrame:
    """Latest verdict per (database, table, variable, check): greatest ``run_ts`` at or
    before ``as_of``; ties prefer the worst status, then the smallest observed text."""
    keys = ["database_name", "table_name", "variable", "check_type"]
    h = history.filter(F.col("run_ts") <= as_of_ts(as_of)).dropDuplicates()
    latest = latest_per_key(
        h, keys,
        [F.desc("run_ts"), F.desc(status_rank("status")), F.asc("observed"), F.asc_nulls_first("rule_id")],
    )
    return latest.select(*keys, "run_ts", "status", "observed", "rule_id")


def segment_key(col) -> Column:
    return fold_case(col)


def not_blank(col: Column) -> Column:
    return col.isNotNull() & (strip_ws(col) != "")


__all__ = [
    "DEFAULT_CADENCE_WEEKS",
    "FLOOR_DAYS",
    "LOOKBACK_DAYS",
    "adaptive_freshness",
    "adaptive_stats",
    "age_rows",
    "freshness_stats",
    "judge_segment_values",
    "latest_check_per_target",
    "live_rows",
    "not_blank",
    "promote_rules",
    "reconcile_pair",
    "reconcile_totals",
    "runs_of",
    "segment_coverage",
    "segment_freshness",
    "segment_key",
    "table_freshness",
    "volume_verdict",
]


def freshness_trend(history: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Share of each table's freshness runs that found it fresh, stale or dead; repeated rows of a run count once, as their worst."""
    a = as_of_ts(as_of)
    statuses = F.array(*map(F.lit, ("fresh", "stale", "dead")))
    recent = history.filter((F.col("checked_at") > a - F.make_interval(days=F.lit(days))) & (F.col("checked_at") <= a))
    runs = recent.groupBy("database_name", "table_name", "checked_at").agg(F.max(F.array_position(statuses, F.col("freshness_status"))).alias("worst"))
    share = lambda place, name: F.avg((F.col("worst") == place).cast("int")).alias(name)
    return runs.filter("worst > 0").groupBy("database_name", "table_name").agg(
        F.count(F.lit(1)).alias("runs"), share(1, "fresh_share"), share(2, "stale_share"), share(3, "dead_share"))
