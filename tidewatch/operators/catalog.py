"""Warehouse listing, schema fingerprints and catalog curation.

The warehouse's column listing arrives as a table of snapshots (one row per
column per table per snapshot).  Model annotations arrive as JSON text.  All
steps are joins and window ranks over those tables; nothing is parsed on the
driver.  Catalog-sized groups (tables of one concept) are the largest window
partitions used here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.common import sha256_hex, strip_ws

TABLE_KEY = ["database_name", "table_name"]

# Databases, table-name fragments and engines that are never monitored.
SKIPPED_DATABASES = ["system", "default", "information_schema"]
SKIPPED_DATABASE_PREFIX = "staging"
SKIPPED_TABLE_FRAGMENTS = ["_raw_", "_backup_2"]
SKIPPED_ENGINES = ["MaterializedView", "LiveView", "WindowView"]

# Column-name rules used to classify listed columns (matching ignores case).
TECHNICAL_PREFIXES = ["_peerdb", "_sign", "_ver", "__"]
DATE_NAME_WORDS = ["date", "time", "day", "month", "period"]
NUMERIC_TYPE_PREFIXES = ["Int", "UInt", "Float", "Decimal"]
MEASURE_NAME_WORDS = ["sales", "mrp", "amount", "revenue", "value", "price", "qty", "quantity", "net", "gross",
                      "disc", "tax", "margin", "total", "cost", "gmv"]
ENTITY_PATTERN = (r"(campaign|ad[ _]group|keyword|search[ _]term|portfolio|journey|report[ _]name|creative)"
                  r"|((^|_)(sku|asin|mat|listing|merchant)(_(code|id|no))?$)")

# Source-type rules by table name; the first match wins.
ERP_DATABASES = ["finance_data"]

# Source types that count as the same when two annotators are compared.
EQUIVALENT_SOURCE_TYPES = ["erp", "finance", "warehouse_ops"]

#: Keys every annotation must carry.
REQUIRED_KEYS = ["description", "summary", "grain", "concept", "source_type", "variables",
                 "monitor_frequency_weeks", "expected_cadence_weeks", "requires_dedup", "dedup_method",
                 "dedup_key", "authority_confidence", "is_static"]

ANNOTATION_SCHEMA = T.StructType([
    T.StructField("description", T.StructType([
        T.StructField("what_it_is", T.StringType()),
        T.StructField("purpose", T.StringType()),
    ])),
    T.StructField("summary", T.StringType()),
    T.StructField("grain", T.StringType()),
    T.StructField("concept", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("variables", T.ArrayType(T.StructType([
        T.StructField("column", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("note", T.StringType()),
    ]))),
    T.StructField("relationships", T.ArrayType(T.StructType([
        T.StructField("to", T.StringType()),
        T.StructField("on", T.StringType()),
        T.StructField("purpose", T.StringType()),
    ]))),
    T.StructField("monitor_frequency_weeks", T.DoubleType()),
    T.StructField("expected_cadence_weeks", T.DoubleType()),
    T.StructField("requires_dedup", T.BooleanType()),
    T.StructField("dedup_method", T.StringType()),
    T.StructField("dedup_key", T.ArrayType(T.StringType())),
    T.StructField("authority_confidence", T.DoubleType()),
    T.StructField("is_static", T.BooleanType()),
    T.StructField("event_date_column", T.StringType()),
])


# ---------------------------------------------------------------- listing


def ranked_snapshots(listing: DataFrame, keep: int | None = 2) -> DataFrame:
    """``(snapshot_at, rk)``: snapshot times newest first (rk 1 is the latest)."""
    snaps = listing.select("snapshot_at").distinct()
    ranked = snaps.withColumn("rk", F.row_number().over(Window.orderBy(F.desc("snapshot_at"))))
    return ranked.filter(F.col("rk") <= keep) if keep else ranked


def snapshot_times(listing: DataFrame) -> DataFrame:
    """One row: the latest snapshot time and the one before it."""
    ranked = ranked_snapshots(listing)
    return ranked.agg(
        F.max(F.when(F.col("rk") == 1, F.col("snapshot_at"))).alias("latest_at"),
        F.max(F.when(F.col("rk") == 2, F.col("snapshot_at"))).alias("previous_at"),
    )


def snapshot(listing: DataFrame, which: str = "latest_at") -> DataFrame:
    """Rows of the latest (or previous) snapshot, repeated listing rows once.  The
    snapshot list has one row per listing time, so adaptive execution broadcasts it."""
    rk = 1 if which == "latest_at" else 2
    times = ranked_snapshots(listing).filter(F.col("rk") == rk).select("snapshot_at")
    return listing.join(times, "snapshot_at", "left_semi").dropDuplicates()


def monitorable(listing: DataFrame) -> DataFrame:
    """Drop system, default and staging databases, raw and backup tables and
    non-plain views."""
    db = F.lower(F.col("database_name"))
    t = F.col("table_name")
    keep = (
        ~db.isin(*SKIPPED_DATABASES)
        & ~db.startswith(SKIPPED_DATABASE_PREFIX)
        & ~F.coalesce(F.array_contains(F.array(*[t.contains(f) for f in SKIPPED_TABLE_FRAGMENTS]), True), F.lit(False))
        & ~F.col("engine").isin(*SKIPPED_ENGINES)
    )
    return listing.filter(keep)


def table_inventory(listing: DataFrame) -> DataFrame:
    """Monitorable tables of the latest snapshot with their ordered columns."""
    rows = monitorable(snapshot(listing))
    return rows.groupBy(*TABLE_KEY).agg(
        F.max("engine").alias("engine"),
        F.max("total_rows").alias("total_rows"),
        F.max("sorting_key").alias("sorting_key"),
        (F.max("engine") == "View").alias("is_view"),
        F.count_distinct("position", "name", "type").cast("int").alias("n_columns"),
        F.transform(
            F.array_sort(F.collect_set(F.struct("position", "name", "type"))),
            lambda c: F.concat(c["name"], F.lit(":"), c["type"]),
        ).alias("columns"),
    )


def watchlist_discovery(listing: DataFrame, sync_column: str = "_peerdb_synced_at", cadence_minutes: int = 1560) -> DataFrame:
    """Non-empty monitorable tables of the latest snapshot that carry the sync column,
    registered as auto-discovered watched tables."""
    rows = monitorable(snapshot(listing)).filter(F.col("engine") != "View")
    per_table = rows.groupBy(*TABLE_KEY).agg(
        F.max(F.col("name") == sync_column).alias("has_sync"),
        F.max("total_rows").alias("total_rows"),
    )
    return per_table.filter(F.col("has_sync") & (F.col("total_rows") > 0)).select(
        *TABLE_KEY,
        F.lit(sync_column).alias("freshness_column"),
        F.lit(cadence_minutes).cast("int").alias("expected_cadence_minutes"),
        F.lit(True).alias("active"),
        F.lit(True).alias("auto_discovered"),
    )


def schema_fingerprint(listing: DataFrame) -> DataFrame:
    """SHA-256 of each table's distinct ``name:type`` pairs sorted by name then type
    (binary order) and joined with ``;``, per snapshot."""
    pairs = listing.select("snapshot_at", *TABLE_KEY, "name", "type").distinct()
    return pairs.groupBy("snapshot_at", *TABLE_KEY).agg(
        sha256_hex(
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("name", "type"))),
                            lambda c: F.concat(c["name"], F.lit(":"), c["type"])),
                ";",
            )
        ).alias("structure_hash")
    )


def fingerprint_pair(listing: DataFrame) -> DataFrame:
    """``(database_name, table_name, old_hash, new_hash)`` between the two latest snapshots."""
    fp = schema_fingerprint(listing)
    tagged = fp.join(ranked_snapshots(listing), "snapshot_at")
    new = tagged.filter(F.col("rk") == 1).select(*TABLE_KEY, F.col("structure_hash").alias("new_hash"))
    old = tagged.filter(F.col("rk") == 2).select(*TABLE_KEY, F.col("structure_hash").alias("old_hash"))
    return old.join(new, TABLE_KEY, "full_outer")


def catalog_diff(listing: DataFrame) -> DataFrame:
    """new, dropped, changed or unchanged per table between the two latest snapshots."""
    pair = fingerprint_pair(listing)
    change = (
        F.when(F.col("old_hash").isNull(), "new")
        .when(F.col("new_hash").isNull(), "dropped")
        .when(F.col("old_hash") != F.col("new_hash"), "changed")
        .otherwise("unchanged")
    )
    return pair.select(*TABLE_KEY, change.alias("change"), "old_hash", "new_hash")


def schema_drift(listing: DataFrame) -> DataFrame:
    """Warn when a table of the latest snapshot changed fingerprint since the previous one."""
    pair = fingerprint_pair(listing).filter(F.col("new_hash").isNotNull())
    status = F.when(F.col("old_hash").isNotNull() & (F.col("old_hash") != F.col("new_hash")), "warn").otherwise("ok")
    return pair.select(*TABLE_KEY, "old_hash", "new_hash", status.alias("status"))


def schema_changes(listing: DataFrame) -> DataFrame:
    """Columns that were added, removed or retyped between each snapshot and the one before it, in tables that both list.

    Each column counts once for its own snapshot and once as the past of the next one, so a single shuffle by table compares all
    snapshots.  A name listed with several types has them joined in order."""
    snapshots = ranked_snapshots(listing, keep=None).select("snapshot_at", "rk")
    types = F.array_join(F.sort_array(F.collect_set("type")), ", ")
    columns = listing.groupBy("snapshot_at", *TABLE_KEY, F.col("name").alias("column_name")).agg(types.alias("type"))
    ranked = columns.join(F.broadcast(snapshots), "snapshot_at").drop("snapshot_at")
    sides = F.array(F.struct(F.col("rk"), F.lit(None).cast("string").alias("old_type"), F.col("type").alias("new_type")),
                    F.struct((F.col("rk") - 1).alias("rk"), F.col("type").alias("old_type"), F.lit(None).cast("string").alias("new_type")))
    both = ranked.select(*TABLE_KEY, "column_name", F.inline(sides)).groupBy("rk", *TABLE_KEY, "column_name").agg(
        F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type"))
    table = Window.partitionBy("rk", *TABLE_KEY)
    both = both.withColumns({"listed_before": F.max("old_type").over(table).isNotNull(), "listed_now": F.max("new_type").over(table).isNotNull()})
    changed = both.where(F.col("listed_before") & F.col("listed_now") & ~F.col("old_type").eqNullSafe(F.col("new_type")))
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").otherwise("retyped")
    return changed.join(F.broadcast(snapshots), "rk").select("snapshot_at", *TABLE_KEY, "column_name", change.alias("change"), "old_type", "new_type")


def broken_references(references: DataFrame, listing: DataFrame) -> DataFrame:
    """Referenced tables and columns that the latest snapshot does not list, once per source.

    ``references``: ``(source, database_name, table_name, columns)``.  A missing table gives one row without a column, and none
    for its columns.  Null and blank column names refer to nothing."""
    names = snapshot(listing).groupBy(*TABLE_KEY).agg(F.collect_set("name").alias("listed"))
    named = F.filter("columns", lambda name: F.coalesce(strip_ws(name) != "", F.lit(False)))
    checked = references.withColumn("columns", named).join(names, TABLE_KEY, "left")
    nothing = F.array(F.lit(None).cast("string"))
    missing = F.when(F.col("listed").isNull(), nothing).otherwise(F.array_except("columns", "listed"))
    return checked.select("source", *TABLE_KEY, F.explode(missing).alias("column_name")).distinct()


def volume_drop(listing: DataFrame) -> DataFrame:
    """Row-count drop of each table between the two latest snapshots."""
    from tidewatch.operators.checks import volume_verdict

    counts = listing.select("snapshot_at", *TABLE_KEY, "total_rows").distinct().join(
        ranked_snapshots(listing), "snapshot_at")
    cur = counts.filter((F.col("rk") == 1) & F.col("total_rows").isNotNull()).groupBy(*TABLE_KEY).agg(
        F.max("total_rows").alias("current"))
    prev = counts.filter(F.col("rk") == 2).groupBy(*TABLE_KEY).agg(F.max("total_rows").alias("previous"))
    joined = cur.join(prev, TABLE_KEY, "left")
    drop, status = volume_verdict(F.col("previous"), F.col("current"))
    return joined.select(*TABLE_KEY, "previous", "current", drop.alias("drop_pct"), status.alias("status"))


# ---------------------------------------------------------------- column and table rules


def base_type(col: Column) -> Column:
    """The type inside ``Nullable(...)`` and ``LowCardinality(...)`` wrappers."""
    t = col
    for _ in range(2):
        t = F.regexp_replace(t, r"^(?:Nullable|LowCardinality)\((.*)\)$", "$1")
    return t


def _any(flags: list[Column]) -> Column:
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def column_flags(name: Column, type_: Column) -> dict[str, Column]:
    """Name and type flags of a listed column."""
    n = F.lower(name)
    bt = base_type(type_)
    technical = _any([n.startswith(p) for p in TECHNICAL_PREFIXES])
    date_candidate = bt.startswith("Date") | _any([n.contains(w) for w in DATE_NAME_WORDS])
    measure = ~technical & (_any([bt.startswith(p) for p in NUMERIC_TYPE_PREFIXES]) | _any([n.contains(w) for w in MEASURE_NAME_WORDS]))
    identifier = (n == "id") | n.endswith("_id") | n.endswith("_no") | n.endswith("entryno") | n.startswith("doc_")
    entity = n.rlike(ENTITY_PATTERN)
    category = n.contains("categor")
    segment = type_.contains("String") & ~(technical | measure | date_candidate | identifier | entity | category)
    return {
        "technical": technical,
        "measure": measure,
        "date_candidate": date_candidate,
        "identifier": identifier,
        "entity": entity,
        "category": category,
        "segment": segment,
    }


def classify_columns(listing: DataFrame) -> DataFrame:
    """Flags of every column of the latest snapshot."""
    cols = snapshot(listing).select(*TABLE_KEY, "name", "type", "position").dropDuplicates(TABLE_KEY + ["name"])
    flags = column_flags(F.col("name"), F.col("type"))
    return cols.select(*TABLE_KEY, "name", *[v.alias(k) for k, v in flags.items()])


def source_type_rule(database_name: Column, table_name: Column) -> Column:
    """Source type from a table's name, first matching rule wins, else NULL."""
    t = F.lower(table_name)
    return (
        F.when(table_name.startswith("BC_") | t.contains("salesinvoice") | F.lower(database_name).isin(*ERP_DATABASES), "erp")
        .when(t.contains("meta_insight") | t.contains("google_ads") | t.contains("performance_marketing"), "perf_marketing")
        .when(t.contains("ga4") | t.contains("shopflo") | t.contains("web_analytics") | t.contains("scraper"), "web_analytics")
        .when(t.endswith("_reference") | t.endswith("_lookup") | t.contains("pincode"), "reference")
        .when(t.contains("order") | t.contains("inventory") | t.contains("product"), "sales_channel")
    )


def classify_source_type(listing: DataFrame) -> DataFrame:
    return listing.select(*TABLE_KEY).distinct().select(
        *TABLE_KEY, source_type_rule(F.col("database_name"), F.col("table_name")).alias("source_type"))


# ---------------------------------------------------------------- annotations


def repair_json(text: Column) -> Column:
    """Strip a code fence, keep the first ``{`` to the last ``}`` and drop trailing commas."""
    t = strip_ws(text)
    t = F.regexp_replace(t, r"^```(?:json)?", "")
    t = F.regexp_replace(t, r"```\s*$", "")
    t = F.regexp_extract(t, r"(?s)(\{.*\})", 1)
    return F.regexp_replace(t, r",(\s*[}\]])", "$1")


def normalize_dedup_method(col: Column) -> Column:
    m = F.lower(strip_ws(col))
    return F.when(m.isin("argmax", "replacing"), "argmax").when(m == "final", "final").otherwise("none")


def parse_annotations(annotations: DataFrame) -> DataFrame:
    """Repair and validate each annotation.

    Adds ``ann`` (parsed struct; the ``answer`` object for adjudicators), ``errors``
    (sorted rule violations), ``valid``, ``dedup_method`` (normalised), and for
    adjudicators ``confidence`` and ``note``.
    """
    df = annotations.dropDuplicates()
    fixed = repair_json(F.col("payload"))
    obj = F.when(F.col("annotator") == "adjudicator", F.get_json_object(fixed, "$.answer")).otherwise(fixed)
    df = df.withColumn("__fixed", fixed).withColumn("__obj", obj).withColumn("__keys", F.json_object_keys("__obj"))
    df = df.withColumn("ann", F.from_json("__obj", ANNOTATION_SCHEMA))
    keys = F.col("__keys")

    def present(k):
        return F.array_contains(keys, k)

    mfw = F.get_json_object("__obj", "$.monitor_frequency_weeks")
    ecw = F.get_json_object("__obj", "$.expected_cadence_weeks")
    errs = [F.when(keys.isNull(), F.lit("unparseable"))]
    errs += [F.when(keys.isNotNull() & ~present(k), F.lit(f"missing:{k}")) for k in REQUIRED_KEYS]
    for fld in ("what_it_is", "purpose"):
        v = F.get_json_object("__obj", f"$.description.{fld}")
        errs.append(F.when(keys.isNotNull() & present("description") & (F.coalesce(strip_ws(v), F.lit("")) == ""),
                           F.lit(f"empty:description.{fld}")))
    errs.append(F.when(keys.isNotNull() & present("monitor_frequency_weeks")
                       & ~F.coalesce(mfw.try_cast("double").between(1, 4), F.lit(False)),
                       F.lit("range:monitor_frequency_weeks")))
    errs.append(F.when(keys.isNotNull() & present("expected_cadence_weeks")
                       & ~F.coalesce(ecw.try_cast("double").between(0.001, 8), F.lit(False)),
                       F.lit("range:expected_cadence_weeks")))
    errors = F.array_sort(F.filter(F.array(*errs), lambda e: e.isNotNull()))
    df = df.withColumn("errors", errors)
    df = df.withColumn("valid", F.size("errors") == 0)
    df = df.withColumn("dedup_method", normalize_dedup_method(F.col("ann.dedup_method")))
    df = df.withColumn("confidence", F.get_json_object("__fixed", "$.confidence").try_cast("double"))
    df = df.withColumn("note", F.get_json_object("__fixed", "$.note"))
    return df.drop("__fixed", "__obj", "__keys")


def validate_annotations(annotations: DataFrame) -> DataFrame:
    return parse_annotations(annotations).select(
        *TABLE_KEY, "annotator", "annotated_at", "valid", "errors", "dedup_method")


def latest_annotation(parsed: DataFrame, annotator: str, valid_only: bool = True) -> DataFrame:
    """Newest annotation of one annotator per table (valid ones only by default)."""
    df = parsed.filter(F.col("annotator") == annotator)
    if valid_only:
        df = df.filter("valid")
    w = Window.partitionBy(*TABLE_KEY).orderBy(F.desc("annotated_at"), F.desc("provider"), F.desc("payload"))
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def _canonical_source(col: Column) -> Column:
    return F.when(col.isin(*EQUIVALENT_SOURCE_TYPES), F.lit("erp")).otherwise(col)


def annotation_agreement(parsed: DataFrame, min_confidence: float = 0.80) -> DataFrame:
    """Does the checker agree with the maker, and does the table need human review?"""
    maker = latest_annotation(parsed, "maker").select(*TABLE_KEY, F.col("ann").alias("m"))
    checker = latest_annotation(parsed, "checker").select(*TABLE_KEY, F.col("ann").alias("c"))
    j = maker.join(checker, TABLE_KEY, "left")
    heuristic = source_type_rule(F.col("database_name"), F.col("table_name"))
    has_checker = F.col("c").isNotNull()
    dedup_differs = ~F.col("m.requires_dedup").eqNullSafe(F.col("c.requires_dedup"))
    source_differs = heuristic.isNull() & ~_canonical_source(F.col("m.source_type")).eqNullSafe(_canonical_source(F.col("c.source_type")))
    agreed = ~has_checker | ~(dedup_differs | source_differs)
    confidence = F.col("m.authority_confidence")
    low = F.coalesce(confidence < min_confidence, F.lit(False))
    return j.select(
        *TABLE_KEY,
        has_checker.alias("has_checker"),
        agreed.alias("agreed"),
        confidence.alias("confidence"),
        (~agreed | low).alias("needs_review"),
        F.when(~agreed, "checker disagrees").when(low, "low confidence").alias("reason"),
    )


def build_catalog(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """One catalog entry per table of the latest snapshot that has a valid maker annotation."""
    latest = snapshot(listing)
    tables = latest.groupBy(*TABLE_KEY).agg(
        F.max("engine").alias("engine"),
        F.max(F.col("name") == "_peerdb_version").alias("has_version"),
        F.max(F.col("name") == "_peerdb_is_deleted").alias("has_delete"),
    )
    maker = latest_annotation(parsed, "maker").select(*TABLE_KEY, "ann", F.col("dedup_method").alias("method"))
    review = annotation_agreement(parsed).select(*TABLE_KEY, "needs_review")
    j = tables.join(maker, TABLE_KEY).join(review, TABLE_KEY, "left")
    version_col = F.when(F.col("has_version"), F.lit("_peerdb_version"))
    delete_col = F.when(F.col("has_delete"), F.lit("_peerdb_is_deleted"))
    requires = F.coalesce(F.col("ann.requires_dedup"), F.lit(False)) | F.col("engine").contains("Replacing")
    key = F.coalesce(F.col("ann.dedup_key"), F.array().cast("array<string>"))
    method = F.when((F.col("method") == "none") & requires & version_col.isNotNull(), "argmax").otherwise(F.col("method"))
    is_view = F.col("engine") == "View"
    conflict = F.when(requires & (F.size(key) == 0) & ~is_view, F.lit("unresolved_dedup"))
    source = F.coalesce(source_type_rule(F.col("database_name"), F.col("table_name")), F.col("ann.source_type"))
    return j.select(
        *TABLE_KEY,
        F.col("ann.concept").alias("concept"),
        F.col("ann.scope").alias("scope"),
        source.alias("source_type"),
        F.col("ann.authority_confidence").alias("authority_confidence"),
        requires.alias("requires_dedup"),
        method.alias("dedup_method"),
        key.alias("dedup_key"),
        version_col.alias("version_col"),
        delete_col.alias("delete_col"),
        conflict.alias("conflict_type"),
        F.when(F.coalesce(F.col("needs_review"), F.lit(False)), "needs_review").otherwise("auto").alias("review_status"),
        F.col("ann.is_static").alias("is_static"),
        F.col("engine"),
    )


def mart_like(name: Column) -> Column:
    n = F.lower(name)
    return n.endswith("bi") | n.endswith("all") | n.contains("_bi")


def elect_authority(catalog: DataFrame) -> DataFrame:
    """One authority per (concept, scope, source type): the most confident, then
    mart-like, then greatest name.  Others point to it; a group whose best confidence
    is 0 or NULL has no authority and every member is a dangling pointer."""
    full = F.concat_ws(".", "database_name", "table_name")
    grp = [F.col("concept"), F.coalesce(F.col("scope"), F.lit("")), F.col("source_type")]
    w = Window.partitionBy(*grp).orderBy(
        F.desc_nulls_last("authority_confidence"), F.desc(mart_like(F.col("table_name"))), F.desc(full))
    ranked = catalog.withColumn("__full", full).withColumn("__rn", F.row_number().over(w))
    gw = Window.partitionBy(*grp)
    ranked = ranked.withColumn("__top", F.max("authority_confidence").over(gw))
    ranked = ranked.withColumn("__winner", F.max(F.when(F.col("__rn") == 1, F.col("__full"))).over(gw))
    no_winner = F.coalesce(F.col("__top"), F.lit(0.0)) == 0
    is_winner = ~no_winner & (F.col("__rn") == 1)
    conflict = (
        F.when(F.col("conflict_type") == "unresolved_dedup", F.lit("unresolved_dedup"))
        .when(no_winner, F.lit("dangling_pointer"))
    )
    return ranked.select(
        "*",
        is_winner.alias("authoritative"),
        F.when(~no_winner & ~is_winner, F.col("__winner")).alias("use_instead"),
        conflict.alias("__conflict"),
    ).drop("conflict_type", "__full", "__rn", "__top", "__winner").withColumnRenamed("__conflict", "conflict_type")


def apply_adjudications(catalog: DataFrame, parsed: DataFrame, min_confidence: float = 0.75, note_len: int = 500) -> DataFrame:
    """Apply a confident adjudicator answer to entries in review; otherwise only keep its note."""
    adj = latest_annotation(parsed, "adjudicator").select(*TABLE_KEY, F.col("ann").alias("a"), "confidence", "note",
                                                          F.col("dedup_method").alias("a_method"))
    j = catalog.filter(F.col("review_status") == "needs_review").join(adj, TABLE_KEY)
    applied = F.coalesce(F.col("confidence") >= min_confidence, F.lit(False))
    a_key = F.coalesce(F.col("a.dedup_key"), F.array().cast("array<string>"))
    a_requires = F.coalesce(F.col("a.requires_dedup"), F.lit(False))

    def pick(new, old):
        return F.when(applied, new).otherwise(old)

    requires = pick(a_requires, F.col("requires_dedup"))
    key = pick(a_key, F.col("dedup_key"))
    conflict = pick(F.when(requires & (F.size(key) == 0), F.lit("unresolved_dedup")), F.col("conflict_type"))
    return j.select(
        *TABLE_KEY,
        applied.alias("applied"),
        pick(F.col("a.concept"), F.col("concept")).alias("concept"),
        pick(F.col("a.source_type"), F.col("source_type")).alias("source_type"),
        requires.alias("requires_dedup"),
        pick(F.greatest(F.col("authority_confidence"), F.col("a.authority_confidence")), F.col("authority_confidence")).alias("authority_confidence"),
        pick(F.lit("confirmed"), F.col("review_status")).alias("review_status"),
        conflict.alias("conflict_type"),
        F.when(~applied, F.substring("note", 1, note_len)).alias("note"),
        pick(F.col("a.scope"), F.col("scope")).alias("scope"),
        pick(F.col("a_method"), F.col("dedup_method")).alias("dedup_method"),
        key.alias("dedup_key"),
        pick(F.col("a.is_static"), F.col("is_static")).alias("is_static"),
    )


def review_queue(elected: DataFrame) -> DataFrame:
    """Entries needing a human: in review first, then least confident (NULL first)."""
    q = elected.filter((F.col("review_status") == "needs_review") | F.col("conflict_type").isNotNull())
    w = Window.orderBy(F.desc(F.col("review_status") == "needs_review"), F.asc_nulls_first("authority_confidence"),
                       "database_name", "table_name")
    return q.withColumn("rank", F.row_number().over(w)).select(
        "rank", *TABLE_KEY, "concept", "review_status", "conflict_type", "authority_confidence")


# ---------------------------------------------------------------- rules between tables

#: Shared-measure preference when two tables are paired, best first.
PREFERRED_MEASURES = ["net_sales", "gross_sales", "sales", "amount"]


def cross_source_rules(catalog: DataFrame, measures: DataFrame, max_pairs: int = 20, tolerance: float = 5.0) -> DataFrame:
    """Pair same-concept tables sharing a measure, first ``max_pairs`` pairs per concept.

    ``measures``: ``(database_name, table_name, measure)``.  Each table is paired only
    with the next ``max_pairs`` tables of each (concept, measure) list, an equi-join
    with bounded fan-out, so no concept group is expanded to all of its pairs.
    """
    entries = catalog.filter(F.col("concept").isNotNull()).select(
        "concept", F.concat_ws(".", "database_name", "table_name").alias("t"), *TABLE_KEY)
    lists = entries.join(measures, TABLE_KEY).select("concept", "measure", "t").distinct()
    w = Window.partitionBy("concept", "measure").orderBy("t")
    lists = lists.withColumn("idx", F.row_number().over(w))
    a = lists.select("concept", "measure", F.col("t").alias("a_table"),
                     F.explode(F.sequence(F.col("idx") + 1, F.col("idx") + max_pairs)).alias("idx"))
    b = lists.select("concept", "measure", "idx", F.col("t").alias("b_table"))
    pairs = a.join(b, ["concept", "measure", "idx"]).select("concept", "a_table", "b_table").distinct()
    wr = Window.partitionBy("concept").orderBy("a_table", "b_table")
    first = pairs.withColumn("rk", F.row_number().over(wr)).filter(F.col("rk") <= max_pairs)
    # The chosen pairs (at most max_pairs per concept) are joined back to both tables'
    # full measure sets, so the preferred shared measure is exact.
    ma = lists.select("concept", F.col("t").alias("a_table"), "measure")
    mb = lists.select("concept", F.col("t").alias("b_table"), "measure")
    shared = first.join(ma, ["concept", "a_table"]).join(mb, ["concept", "b_table", "measure"])
    pos = F.array_position(F.array(*[F.lit(m) for m in PREFERRED_MEASURES]), F.col("measure")).cast("int")
    prio = F.when(pos > 0, pos).otherwise(F.lit(len(PREFERRED_MEASURES) + 1))
    chosen = shared.groupBy("concept", "a_table", "b_table").agg(F.min(F.struct(prio.alias("p"), F.col("measure").alias("m"))).alias("x"))
    return chosen.select(
        "concept", "a_table", "b_table", F.col("x.m").alias("measure"),
        F.lit(tolerance).alias("tolerance_pct"), F.lit("a≈b").alias("direction"), F.lit("observe").alias("status"))


def rule_id(*parts: Column) -> Column:
    """Stable id of a rule from its identity; the same rule always gets the same id."""
    return F.concat(F.lit("rule-"), F.substring(sha256_hex(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])), 1, 16))
