"""Change-data-capture tables: live rows, current rows per key, deduplicated counts and sums.

A CDC table holds several versions per business key, a version column and a
delete flag.  The current row of a key is its highest version; when any row at
that version is a delete (tombstone) the key is gone.  All operators here are
one hash/sort aggregate keyed by the business key: map-side partial
aggregation collapses versions and replays before the shuffle, so a key with a
third of the rows costs one row per map task, not a hot reducer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import parse_measure


@dataclass(frozen=True)
class CdcSpec:
    """How a table encodes change data: business key, version and delete columns."""

    keys: tuple[str, ...] = ()
    version_col: str | None = "_peerdb_version"
    delete_col: str | None = "_peerdb_is_deleted"
    synced_col: str | None = "_peerdb_synced_at"
    extra: dict = field(default_factory=dict)

    @property
    def complete(self) -> bool:
        return bool(self.keys) and self.version_col is not None and self.delete_col is not None


SALES_SPEC = CdcSpec(keys=("order_id", "line_no"))
ORDERS_SPEC = CdcSpec(keys=("order_id",))


def deleted_flag(df: DataFrame, delete_col: str | None) -> Column:
    """1 for a tombstone, 0 otherwise (a table without the column has none)."""
    if delete_col is None or delete_col not in df.columns:
        return F.lit(0)
    return F.coalesce(F.col(delete_col).cast("int"), F.lit(0))


def live_rows(df: DataFrame, delete_col: str | None = "_peerdb_is_deleted") -> DataFrame:
    """Rows that are not tombstones; older versions and replays stay."""
    if delete_col is None or delete_col not in df.columns:
        return df
    return df.filter(F.col(delete_col).cast("int") == 0)


def live_rows_by_value(df: DataFrame, column: str, delete_col: str = "_peerdb_is_deleted") -> DataFrame:
    """Live and total row counts per stored value of ``column`` (NULL is its own group)."""
    return df.groupBy(column).agg(
        F.count_if(deleted_flag(df, delete_col) == 0).alias("live_rows"),
        F.count(F.lit(1)).alias("all_rows"),
    )


def latest_per_key(df: DataFrame, keys, order_by: list[Column]) -> DataFrame:
    """Newest row per key by ``order_by`` (first is most significant, all descending
    as given).  Planned as a window group limit, which pre-filters before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def current_rows(df: DataFrame, spec: CdcSpec, columns: list[str] | None = None) -> DataFrame:
    """The current live row of every key: highest version, gone when a delete ties it.

    ``columns`` are carried from the winning row (default: all non-key columns).
    Identical replays collapse; among different rows at one version the delete wins,
    then the greatest row, so the answer never depends on file order.
    """
    keys = list(spec.keys)
    carry = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    carry = [c for c in carry if c not in (spec.version_col, spec.delete_col)]
    winner = F.max(
        F.struct(
            F.col(spec.version_col).alias("__v"),
            deleted_flag(df, spec.delete_col).alias("__d"),
            *[F.col(c) for c in carry],
        )
    ).alias("__w")
    out = df.groupBy(*keys).agg(winner).filter(F.col("__w.__d") == 0)
    return out.select(
        *keys,
        *[F.col(f"__w.{c}").alias(c) for c in carry],
        F.col("__w.__v").alias(spec.version_col),
    )


def dedup_count(df: DataFrame, spec: CdcSpec) -> DataFrame:
    """Row counts under three specs in one pass: ``full`` (keys whose current row is
    live), ``key_only`` (distinct keys) and ``none`` (live rows, replays included)."""
    keys = list(spec.keys)
    d = deleted_flag(df, spec.delete_col)
    per_key = df.groupBy(*keys).agg(
        F.max(F.struct(F.col(spec.version_col).alias("v"), d.alias("d"))).alias("w"),
        F.count_if(d == 0).alias("live"),
    )
    totals = per_key.agg(
        F.count_if(F.col("w.d") == 0).alias("full"),
        F.count(F.lit(1)).alias("key_only"),
        F.coalesce(F.sum("live"), F.lit(0)).alias("none"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("full").alias("spec"), F.col("full").cast("long").alias("row_count")),
                F.struct(F.lit("key_only").alias("spec"), F.col("key_only").cast("long").alias("row_count")),
                F.struct(F.lit("none").alias("spec"), F.col("none").cast("long").alias("row_count")),
            )
        )
    )


def exact_money(col: Column) -> Column:
    """A measure as an exact decimal, so sums are exact to the cent."""
    return col.cast("decimal(38,6)")


def dedup_sum(df: DataFrame, spec: CdcSpec, measure: Column) -> DataFrame:
    """Sum of ``measure`` over current live rows (``full``) and over all live rows (``none``).

    A NULL measure adds nothing; no rows give 0.  Both come from one aggregate.
    """
    keys = list(spec.keys)
    d = deleted_flag(df, spec.delete_col)
    m = exact_money(measure)
    per_key = df.groupBy(*keys).agg(
        F.max(F.struct(F.col(spec.version_col).alias("v"), d.alias("d"), m.alias("m"))).alias("w"),
        F.sum(F.when(d == 0, m)).alias("live_sum"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("w.d") == 0, F.col("w.m"))), F.lit(0)).cast("double").alias("full"),
        F.coalesce(F.sum("live_sum"), F.lit(0)).cast("double").alias("none"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("full").alias("spec"), F.col("full").alias("total")),
                F.struct(F.lit("none").alias("spec"), F.col("none").alias("total")),
            )
        )
    )


def sales_measure(df: DataFrame) -> Column:
    return parse_measure(F.col("net_sales"))


def live_total(df: DataFrame, spec: CdcSpec, measure: Column | None) -> DataFrame:
    """One-row deduplicated total used by reconciliation: the ``full`` sum when a
    measure is given, else the ``full`` count."""
    if measure is None:
        return dedup_count(df, spec).filter("spec = 'full'").select(F.col("row_count").cast("double").alias("total"))
    return dedup_sum(df, spec, measure).filter("spec = 'full'").select("total")


def reconciliation_gaps(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers against the sum of their lines, per day and platform of the header.

    ``orders`` has ``order_id``, ``amount``, ``order_ts`` and ``platform``, ``lines`` has ``order_id``, ``line_no`` and ``amount``,
    both with their change-data columns; only current live keys count.  An order found on one side only has 0 on the other,
    and lines without a header have neither day nor platform."""
    cents = lambda amount: F.coalesce(amount, F.lit(0)).cast("decimal(38,2)")
    headers = current_rows(orders, ORDERS_SPEC, ["amount", "order_ts", "platform"]).select(
        "order_id", cents(F.col("amount")).alias("header"), F.to_date("order_ts").alias("day"), "platform", F.lit(None).cast("decimal(38,6)").alias("line"))
    sold = current_rows(lines, SALES_SPEC, ["amount"]).select(
        "order_id", F.lit(None).cast("decimal(38,2)").alias("header"), F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("string").alias("platform"), exact_money(F.col("amount")).alias("line"))
    per_order = headers.unionByName(sold).groupBy("order_id").agg(
        cents(F.max("header")).alias("header"), cents(F.sum("line")).alias("line"), F.max("day").alias("day"), F.max("platform").alias("platform"))
    return per_order.groupBy("day", "platform").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("header").cast("double").alias("header_total"),
        F.sum("line").cast("double").alias("line_total"),
        (F.sum("line") - F.sum("header")).cast("double").alias("gap"),
        F.count_if(F.col("header") != F.col("line")).alias("mismatched_orders"),
    )


def restated_totals(lines: DataFrame, spec: CdcSpec, as_of: Column, settle_days: int = 2) -> DataFrame:
    """Each day's total as known ``settle_days`` after its start, and as known at ``as_of``.

    ``lines`` has a ``day`` and an ``amount`` beside its change-data columns.  Versions are first reduced to the best one of each
    key and midnight from which it was known, so a key that changes very often has one row per calendar day."""
    keys = list(spec.keys)
    start = F.date_trunc("day", spec.synced_col)
    known = F.when(start == F.col(spec.synced_col), start).otherwise(start + F.expr("INTERVAL 1 DAY"))
    version = F.struct(F.col(spec.version_col).alias("v"), deleted_flag(lines, spec.delete_col).alias("d"), "day", exact_money(F.col("amount")).alias("amount"))
    daily = lines.filter(F.col(spec.synced_col) <= as_of).groupBy(*keys, known.alias("at")).agg(F.max(version).alias("row"))

    # each day that a key ever had asks for the key's state at the time when that day was first totalled
    settled = lambda day: F.date_add(day, settle_days).cast("timestamp")
    asked = daily.filter("row.d = 0 AND row.day IS NOT NULL").select(*keys, settled("row.day").alias("at"), F.col("row.day").alias("asked")).distinct()
    until = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = daily.unionByName(asked, allowMissingColumns=True).withColumn("row", F.max("row").over(until))
    amount = F.coalesce("row.amount", F.lit(0).cast("decimal(38,6)"))
    none = F.lit(None).cast("decimal(38,6)")
    first = states.filter("asked = row.day AND row.d = 0").select(F.col("asked").alias("day"), amount.alias("first"), none.alias("current"))
    now = daily.groupBy(*keys).agg(F.max("row").alias("row")).filter("row.d = 0 AND row.day IS NOT NULL")
    now = now.select(F.col("row.day").alias("day"), none.alias("first"), amount.alias("current"))
    total = lambda name: F.round(F.coalesce(F.sum(name), F.lit(0)), 2)
    totals = first.unionByName(now).filter(settled("day") <= as_of).groupBy("day").agg(total("first").alias("first"), total("current").alias("current"))
    return totals.select("day", F.col("first").cast("double").alias("first_total"), F.col("current").cast("double").alias("current_total"),
                         (F.col("current") - F.col("first")).cast("double").alias("change"))
