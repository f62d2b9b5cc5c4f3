"""People's edits of catalog entries, and merges of new entries that respect them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.common import as_of_ts
from tidewatch.operators.catalog import TABLE_KEY


def folded_edits(edits: DataFrame, as_of) -> DataFrame:
    """The winning edit of each kind per entry: the latest, and of simultaneous ones that with the greatest value.

    A confirmation has no value, a static mark is true unless its value says false, and an event date names a column.  Edits
    of any other kind or value are invalid and don't count."""
    action, value = F.col("action"), F.col("value")
    valid = (action == "confirm") | ((action == "static") & F.coalesce(value.isin("true", "false"), F.lit(True))) | (
        (action == "event_date") & value.isNotNull())
    latest = lambda kind: F.max(F.when(action == kind, F.struct("edited_at", "value"))).alias(kind)
    return edits.where((F.col("edited_at") <= as_of_ts(as_of)) & valid).groupBy(*TABLE_KEY).agg(
        *[latest(kind) for kind in ("confirm", "static", "event_date")])


def apply_edits(entries: DataFrame, edits: DataFrame, as_of) -> DataFrame:
    """``entries`` with people's edits applied; ``pinned`` marks those that have one now or had one before."""
    edited = entries.join(folded_edits(edits, as_of), TABLE_KEY, "left")
    confirmed, static, event_date = (F.col(kind).isNotNull() for kind in ("confirm", "static", "event_date"))
    return edited.withColumns({
        "review_status": F.when(confirmed, "confirmed").otherwise(F.col("review_status")),
        "conflict_type": F.when(~confirmed, F.col("conflict_type")),
        "is_static": F.when(static, F.coalesce(F.col("static.value") != "false", F.lit(True))).otherwise(F.col("is_static")),
        "event_date_column": F.when(event_date, F.col("event_date.value")).otherwise(F.col("event_date_column")),
        "pinned": F.col("pinned") | confirmed | static | event_date,
    }).select(*entries.columns)


def merge_entries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored entries updated by new ones of the same columns.

    New entries replace stored ones, but a pinned entry keeps its content and only takes the new fingerprint, which records that
    the table was classified with this structure.  Stored entries without a new one stay."""
    content = [c for c in new.columns if c not in TABLE_KEY]
    side = lambda df, name: df.select(*TABLE_KEY, F.struct(*content).alias(name))
    both = side(stored, "old").join(side(new, "new"), TABLE_KEY, "full_outer")
    keep = F.col("new").isNull() | F.coalesce(F.col("old.pinned"), F.lit(False))
    merged = both.withColumn("entry", F.when(keep, F.col("old")).otherwise(F.col("new")))
    fingerprint = F.coalesce("new.structure_hash", "old.structure_hash").alias("structure_hash")
    return merged.select(*TABLE_KEY, *[fingerprint if c == "structure_hash" else F.col(f"entry.{c}") for c in content])
