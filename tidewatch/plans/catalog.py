"""Discovery jobs: warehouse listing, annotations, catalog, targets and rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.common import as_of_ts
from tidewatch.operators import catalog as cat
from tidewatch.operators import cdc, profile
from tidewatch.plans.context import MONITORED, Ctx

TABLE_KEY = cat.TABLE_KEY

#: Business priority of segment column names, best first.
SEGMENT_PRIORITY = ["platform", "brand", "channel", "marketplace", "region", "store", "division", "currency"]
#: Name fragments that demote a segment candidate to a last resort.
DEMOTED_SEGMENT_WORDS = ["type", "status", "flag", "is_", "mmm"]
#: Whole names (lower case, without '_') that mark a business event date, best first.
EVENT_DATE_PRIORITY = ["salesdate", "postingdate", "invoicedate", "transactiondate", "orderdate",
                       "documentdate", "billdate", "eventdate", "shipdate", "deliverydate"]
#: Prefixes of load-time columns that are never a business date.
LOAD_TIME_PREFIXES = ["_peerdb", "created", "updated", "modified", "synced", "inserted"]


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _listing(ctx: Ctx) -> DataFrame:
    return ctx.table("warehouse_columns")


def _parsed(ctx: Ctx) -> DataFrame:
    return ctx.memo("parsed_annotations", lambda: _parse_annotation_table(ctx))


def _parse_annotation_table(ctx: Ctx) -> DataFrame:
    return cat.parse_annotations(ctx.table("annotations"))


def table_inventory(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Monitorable tables of the latest listing with engine, row count and ordered columns."""
    ctx = Ctx(spark, root, as_of)
    return cat.table_inventory(_listing(ctx))


def watchlist_discovery(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Watched-table registrations for non-empty tables with the replication sync column."""
    ctx = Ctx(spark, root, as_of)
    return cat.watchlist_discovery(_listing(ctx))


def schema_fingerprint(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Column fingerprint of each listed table per snapshot."""
    ctx = Ctx(spark, root, as_of)
    return cat.schema_fingerprint(_listing(ctx))


def catalog_diff(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """new / changed / unchanged / dropped per table between the two latest listings."""
    ctx = Ctx(spark, root, as_of)
    return cat.catalog_diff(_listing(ctx))


def schema_drift(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Schema drift verdict per table of the latest listing."""
    ctx = Ctx(spark, root, as_of)
    return cat.schema_drift(_listing(ctx))


def schema_changes(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Columns added, removed or retyped between successive listings."""
    return cat.schema_changes(_listing(Ctx(spark, root, as_of)))


def stored_references(ctx: Ctx) -> DataFrame:
    """``(source, database_name, table_name, columns)``: what targets, tracked segments, watched tables and annotations refer to."""
    a = as_of_ts(ctx.as_of)
    nothing = F.array().cast("array<string>")
    listed = lambda array: F.coalesce(array, nothing)
    watched = ctx.table("freshness_history").where((F.col("checked_at") > a - F.expr("INTERVAL 24 HOURS")) & (F.col("checked_at") <= a))
    maker = _parsed(ctx).where("valid AND annotator = 'maker'").groupBy(*TABLE_KEY).agg(F.max_by("ann", F.struct("annotated_at", "payload")).alias("ann"))
    sources = {
        "target": (ctx.table("monitor_targets").where("status = 'active'"), F.concat(
            F.array("variable", "event_date_column", F.coalesce("freshness_column", F.lit("_peerdb_synced_at"))), listed(F.col("key_columns")))),
        "segment": (ctx.table("segment_state").where("lifecycle = 'active'"), F.array("variable")),
        "watchlist": (watched, nothing),
        "annotation": (maker, F.concat(F.array("ann.event_date_column"), listed(F.col("ann.dedup_key")), listed(F.col("ann.variables.column")))),
    }
    return _union([rows.select(F.lit(source).alias("source"), *TABLE_KEY, columns.alias("columns")).distinct()
                   for source, (rows, columns) in sources.items()])


def broken_references(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Tables and columns that monitoring still refers to, but the warehouse no longer has."""
    ctx = Ctx(spark, root, as_of)
    return cat.broken_references(stored_references(ctx), _listing(ctx))


def volume_drop(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Row-count drop per table against the previous listing."""
    ctx = Ctx(spark, root, as_of)
    return cat.volume_drop(_listing(ctx))


def classify_columns(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Name and type flags of each column of the latest listing."""
    ctx = Ctx(spark, root, as_of)
    return cat.classify_columns(_listing(ctx))


def classify_source_type(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Name-rule source type of every listed table."""
    ctx = Ctx(spark, root, as_of)
    return cat.classify_source_type(_listing(ctx))


def validate_annotations(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Repaired and validated annotations with their rule violations."""
    ctx = Ctx(spark, root, as_of)
    return cat.validate_annotations(ctx.table("annotations"))


def annotation_agreement(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Maker against checker per table, and whether a human must review it."""
    ctx = Ctx(spark, root, as_of)
    return cat.annotation_agreement(_parsed(ctx))


def catalog_entries(ctx: Ctx) -> DataFrame:
    return ctx.memo("catalog_entries", lambda: _catalog_entries(ctx))


def _catalog_entries(ctx: Ctx) -> DataFrame:
    return cat.build_catalog(_listing(ctx), _parsed(ctx))


def build_catalog(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One catalog entry per annotated table of the latest listing."""
    ctx = Ctx(spark, root, as_of)
    return catalog_entries(ctx).drop("engine")


def elect_authority(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Authoritative table per concept, scope and source type."""
    ctx = Ctx(spark, root, as_of)
    return cat.elect_authority(catalog_entries(ctx)).select(
        *TABLE_KEY, "authoritative", "use_instead", "conflict_type")


def apply_adjudications(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Adjudicator answers applied to catalog entries in review."""
    ctx = Ctx(spark, root, as_of)
    return cat.apply_adjudications(catalog_entries(ctx), _parsed(ctx)).select(
        *TABLE_KEY, "applied", "concept", "source_type", "requires_dedup", "authority_confidence",
        "review_status", "conflict_type", "note")


def review_queue(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Catalog entries that need a human, most urgent first."""
    ctx = Ctx(spark, root, as_of)
    return cat.review_queue(cat.elect_authority(catalog_entries(ctx)))


def listed_measures(ctx: Ctx) -> DataFrame:
    return ctx.memo("listed_measures", lambda: _listed_measures(ctx))


def _listed_measures(ctx: Ctx) -> DataFrame:
    """``(database_name, table_name, measure)``: measure-flagged columns of the latest
    listing, lower-cased with spaces as '_'."""
    flags = cat.classify_columns(_listing(ctx)).filter("measure")
    return flags.select(*TABLE_KEY, F.regexp_replace(F.lower("name"), " ", "_").alias("measure")).distinct()


def cross_source_rules(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Reconciliation pairs of same-concept tables sharing a measure."""
    ctx = Ctx(spark, root, as_of)
    return cat.cross_source_rules(catalog_entries(ctx), listed_measures(ctx))


# ---------------------------------------------------------------- event dates and segments


def _mirror_date_profiles(ctx: Ctx) -> DataFrame:
    frames = []
    for mt in MONITORED:
        df = cdc.live_rows(ctx.monitored(mt))
        cands = {mt.event_time: mt.event_ts(), "_peerdb_synced_at": F.col("_peerdb_synced_at")}
        frames.append(profile.date_profile(df, cands, ctx.as_of).select(
            F.lit(mt.database_name).alias("database_name"), F.lit(mt.table_name).alias("table_name"), "*"))
    return _union(frames)


def event_date_choice(ctx: Ctx) -> DataFrame:
    return ctx.memo("event_date_choice", lambda: _event_date_choice(ctx))


def _event_date_choice(ctx: Ctx) -> DataFrame:
    """``(database_name, table_name, event_date_column, source)`` for the monitored tables."""
    listed = cat.snapshot(_listing(ctx)).select(*TABLE_KEY, "name").distinct()
    mirror = ctx.spark.createDataFrame([(mt.database_name, mt.table_name) for mt in MONITORED],
                                       "database_name string, table_name string")
    prof = _mirror_date_profiles(ctx)
    valid = prof.filter(
        (F.col("non_null") > 0) & (F.col("max_ts") >= F.lit("2000-01-01").cast("timestamp"))
        & (F.col("future") < F.col("non_null") * 0.5)
    ).select(*TABLE_KEY, F.col("column_name").alias("name"))
    valid_listed = valid.join(listed, TABLE_KEY + ["name"], "left_semi")
    parsed = _parsed(ctx).filter(~F.array_contains("errors", "unparseable"))
    maker = cat.latest_annotation(parsed, "maker", valid_only=False).select(
        *TABLE_KEY, F.col("ann.event_date_column").alias("proposal"), F.col("ann.is_static").alias("is_static"))
    n = F.lower("name")
    prio = F.array_position(F.array(*[F.lit(x) for x in EVENT_DATE_PRIORITY]), F.regexp_replace(n, "_", ""))
    load = reduce(lambda a, b: a | b, [n.startswith(p) for p in LOAD_TIME_PREFIXES])
    technical = reduce(lambda a, b: a | b, [n.startswith(p) for p in cat.TECHNICAL_PREFIXES])
    cands = valid_listed.join(maker, TABLE_KEY, "left").withColumns({
        "is_proposal": (F.col("name") == F.col("proposal")) & ~technical,
        "prio": F.when(prio > 0, prio),
        "dateish": n.endswith("date") & ~load,
    })
    per_table = cands.groupBy(*TABLE_KEY).agg(
        F.max(F.when(F.col("is_proposal"), F.col("name"))).alias("by_proposal"),
        F.min_by(F.when(F.col("prio").isNotNull(), F.col("name")), F.col("prio")).alias("by_priority"),
        F.count_if("dateish").alias("n_dateish"),
        F.max(F.when(F.col("dateish"), F.col("name"))).alias("only_date"),
    )
    j = mirror.join(per_table, TABLE_KEY, "left").join(maker, TABLE_KEY, "left")
    static = F.coalesce(F.col("is_static"), F.lit(False))
    only = F.when(F.col("n_dateish") == 1, F.col("only_date"))
    column = F.when(static, F.lit(None)).otherwise(F.coalesce("by_proposal", "by_priority", only))
    source = (
        F.when(static, "none")
        .when(F.col("by_proposal").isNotNull(), "proposal")
        .when(F.col("by_priority").isNotNull(), "priority")
        .when(only.isNotNull(), "only_date")
        .otherwise("none")
    )
    return j.select(*TABLE_KEY, column.cast("string").alias("event_date_column"), source.alias("source"))


def pick_event_date(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Business event-date column of each monitored table, and which rule chose it."""
    ctx = Ctx(spark, root, as_of)
    return event_date_choice(ctx)


def segment_choice(ctx: Ctx, max_segments: int = 3, min_values: int = 3, max_values: int = 65) -> DataFrame:
    """Up to three segment columns per monitored table by priority and exact cardinality."""
    return ctx.memo(f"segment_choice:{max_segments}:{min_values}:{max_values}",
                    lambda: _segment_choice(ctx, max_segments, min_values, max_values))


def _segment_choice(ctx: Ctx, max_segments: int, min_values: int, max_values: int) -> DataFrame:
    flags = cat.classify_columns(_listing(ctx)).filter("segment")
    positions = cat.snapshot(_listing(ctx)).select(*TABLE_KEY, "name", "position").dropDuplicates(TABLE_KEY + ["name"])
    frames = []
    for mt in MONITORED:
        df = ctx.monitored(mt)
        scoped = cdc.live_rows(df).filter(profile.within_lookback(mt.event_ts(), ctx.as_of, profile.LOOKBACK_DAYS))
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        counts = profile.value_counts(scoped, {c: F.col(c) for c in text_cols})
        card = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
        frames.append(card.select(F.lit(mt.database_name).alias("database_name"), F.lit(mt.table_name).alias("table_name"),
                                  F.col("column_name").alias("name"), "n_distinct"))
    card = _union(frames)
    n = F.lower("name")
    first_word = F.try_element_at(F.filter(F.array(*[F.lit(w) for w in SEGMENT_PRIORITY]), lambda w: n.contains(w)), F.lit(1))
    prio = F.array_position(F.array(*[F.lit(w) for w in SEGMENT_PRIORITY]), first_word)
    demoted = reduce(lambda a, b: a | b, [n.contains(w) for w in DEMOTED_SEGMENT_WORDS])
    rank_key = F.when(first_word.isNotNull(), prio - 1).when(demoted, 90).otherwise(50)
    cands = flags.select(*TABLE_KEY, "name").join(positions, TABLE_KEY + ["name"]).join(card, TABLE_KEY + ["name"], "left")
    cands = cands.withColumn("rank_key", rank_key).filter(
        F.coalesce(F.col("n_distinct"), F.lit(0)).between(min_values, max_values))
    cands = cands.withColumn("has_regular", F.max(F.col("rank_key") < 90).over(Window.partitionBy(*TABLE_KEY)))
    cands = cands.filter((F.col("rank_key") < 90) | ~F.col("has_regular"))
    w = Window.partitionBy(*TABLE_KEY).orderBy("rank_key", "position", "name")
    return cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= max_segments).select(
        *TABLE_KEY, F.col("rank").cast("int").alias("rank"), F.col("name").alias("column_name"), "n_distinct")


def select_segments(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Segment columns chosen for each monitored table."""
    ctx = Ctx(spark, root, as_of)
    return segment_choice(ctx).select("table_name", "rank", "column_name", F.col("n_distinct").cast("long"))


def derive_target_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("derive_target_rows", lambda: _derive_target_rows(ctx))


def _derive_target_rows(ctx: Ctx) -> DataFrame:
    entries = catalog_entries(ctx).filter(
        ~F.col("engine").contains("View") & ~F.lower("database_name").isin("system", "default"))
    maker = cat.latest_annotation(_parsed(ctx), "maker").select(
        *TABLE_KEY,
        F.col("ann.monitor_frequency_weeks").cast("int").alias("monitor_frequency_weeks"),
        F.when(F.col("ann.expected_cadence_weeks").between(0.001, 8), F.col("ann.expected_cadence_weeks")).alias("expected_cadence_weeks"),
        F.col("ann.event_date_column").alias("proposal"),
    )
    listed = cat.snapshot(_listing(ctx)).select(*TABLE_KEY, F.col("name").alias("proposal")).distinct().withColumn("listed", F.lit(True))
    picked = event_date_choice(ctx).select(*TABLE_KEY, F.col("event_date_column").alias("picked"), F.lit(True).alias("mirror"))
    base = (
        entries.select(*TABLE_KEY, "is_static")
        .join(maker, TABLE_KEY, "left")
        .join(listed, TABLE_KEY + ["proposal"], "left")
        .join(picked, TABLE_KEY, "left")
    )
    event_date = F.when(F.col("mirror").isNotNull(), F.col("picked")).when(F.col("listed"), F.col("proposal"))
    tables = base.select(*TABLE_KEY, F.lit("").alias("variable"), "monitor_frequency_weeks", "expected_cadence_weeks",
                         "is_static", event_date.alias("event_date_column"), F.lit("active").alias("status"))
    segs = segment_choice(ctx).select(*TABLE_KEY, F.col("column_name").alias("seg"))
    seg_rows = tables.join(segs, TABLE_KEY).select(*TABLE_KEY, F.col("seg").alias("variable"), "monitor_frequency_weeks",
                                                   "expected_cadence_weeks", "is_static", "event_date_column", "status")
    return tables.unionByName(seg_rows)


def derive_targets(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Monitor targets: one per catalogued table and per tracked segment column."""
    ctx = Ctx(spark, root, as_of)
    return derive_target_rows(ctx)


def rule_rows(ctx: Ctx) -> DataFrame:
    return ctx.memo("rule_rows", lambda: _rule_rows(ctx))


def _rule_rows(ctx: Ctx) -> DataFrame:
    targets = derive_target_rows(ctx).filter(F.col("variable") != "")
    full = F.concat_ws(".", "database_name", "table_name")
    seg = targets.select(F.lit("segment_vs_total").alias("rule_kind"), full.alias("a_table"), F.col("variable").alias("a_dimension"),
                         full.alias("b_table"), F.lit(1.0).alias("tolerance_pct"), F.lit("a≈b").alias("direction"))
    elected = cat.elect_authority(catalog_entries(ctx)).filter(F.col("use_instead").isNotNull())
    div = elected.select(F.lit("divergence").alias("rule_kind"), full.alias("a_table"), F.lit("").alias("a_dimension"),
                         F.col("use_instead").alias("b_table"), F.lit(2.0).alias("tolerance_pct"), F.lit("a≈b").alias("direction"))
    maker = cat.latest_annotation(_parsed(ctx), "maker").select(*TABLE_KEY, F.explode("ann.relationships").alias("r"))
    ref = maker.select(F.lit("referential_integrity").alias("rule_kind"), full.alias("a_table"),
                       F.coalesce(F.col("r.on"), F.lit("")).alias("a_dimension"), F.col("r.to").alias("b_table"),
                       F.lit(0.0).alias("tolerance_pct"), F.lit("a≤b").alias("direction"))
    rules = seg.unionByName(div).unionByName(ref).distinct()
    return rules.select(
        cat.rule_id(F.col("rule_kind"), F.col("a_table"), F.col("a_dimension"), F.col("b_table")).alias("rule_id"),
        "rule_kind", "a_table", "a_dimension", "b_table", "tolerance_pct", "direction",
        F.lit("observe").alias("status"), F.lit("row_count").alias("metric"), F.lit(0).alias("stable_runs"))


def generate_rules(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Reconciliation rules in observe mode for segments, duplicates and relationships."""
    ctx = Ctx(spark, root, as_of)
    return rule_rows(ctx).select("rule_id", "rule_kind", "a_table", "a_dimension", "b_table", "tolerance_pct",
                                 "direction", "status")


def segment_value_lifecycle(spark: SparkSession, root: str, as_of: str | None = None, max_len: int = 64) -> DataFrame:
    """Next lifecycle state of every tracked segment value from the last year of live rows."""
    ctx = Ctx(spark, root, as_of)
    state = ctx.table("segment_state")
    tracked = state.select("table_name", "variable").distinct()
    frames = []
    for mt in MONITORED:
        df = cdc.live_rows(ctx.monitored(mt)).filter(profile.within_lookback(mt.event_ts(), ctx.as_of, profile.LOOKBACK_DAYS))
        cols = {c: F.col(c) for c in df.columns if c in mt.segments}
        vals = profile.unpivot_values(df, cols, name="variable").filter(F.length("value") <= max_len).distinct()
        frames.append(vals.select(F.lit(mt.table_name).alias("table_name"), "variable", "value"))
    seen = _union(frames).join(tracked, ["table_name", "variable"], "left_semi").withColumn("seen", F.lit(True))
    prior = state.select("table_name", "variable", "value", "first_seen", "last_seen", "lifecycle", "retired_at",
                         "expected_cadence_weeks")
    j = prior.join(seen, ["table_name", "variable", "value"], "full_outer")
    a = as_of_ts(ctx.as_of)
    is_seen = F.coalesce(F.col("seen"), F.lit(False))
    return j.select(
        "table_name", "variable", "value",
        F.when(is_seen, F.coalesce("first_seen", a)).otherwise(F.col("first_seen")).alias("first_seen"),
        F.when(is_seen, a).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(is_seen, "active").otherwise("retired").alias("lifecycle"),
        F.when(is_seen, F.lit(None).cast("timestamp"))
        .when(F.col("lifecycle") == "retired", F.coalesce("retired_at", a)).otherwise(a).alias("retired_at"),
        "expected_cadence_weeks",
    )
