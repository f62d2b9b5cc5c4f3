"""Checks of any table from a description of its key, time columns and cadence."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tidewatch.functions.common import parse_event_time
from tidewatch.operators.cdc import deleted_flag
from tidewatch.operators.checks import DEFAULT_CADENCE_WEEKS, table_freshness

VERSION = "_peerdb_version"
DELETED = "_peerdb_is_deleted"
SYNCED = "_peerdb_synced_at"

MEASURES = "row_count bigint, last_sync_at timestamp, last_event_at timestamp"
DESCRIBED = f"database_name string, table_name string, tolerance double, is_static boolean, error string, {MEASURES}"


def column(name: str) -> Column:
    """A top-level column by its exact name, dots and quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def time_column(df: DataFrame, name: str | None) -> Column:
    """A column as a time: text is parsed, and no column is always NULL."""
    if name is None:
        return F.lit(None).cast("timestamp")
    temporal = isinstance(df.schema[name].dataType, (DateType, TimestampNTZType, TimestampType))
    return column(name).cast("timestamp") if temporal else parse_event_time(column(name))


def table_measures(df: DataFrame, keys: list[str], synced: str, event_date: str | None) -> DataFrame:
    """One row: current rows, last write, and latest event time of rows that aren't marked deleted.

    A key counts unless a row of its highest version is a delete.  Without keys, every row that isn't a delete counts."""
    deleted = deleted_flag(df, DELETED)
    version = F.col(VERSION) if VERSION in df.columns else F.lit(0)
    newest = F.max(F.struct(version.alias("version"), deleted.alias("deleted"))).alias("newest")
    times = [F.max(time_column(df, synced)).alias("last_sync_at"),
             F.max(F.when(deleted == 0, time_column(df, event_date))).alias("last_event_at")]
    if not keys:
        return df.agg(F.count_if(deleted == 0).alias("row_count"), *times)
    per_key = df.groupBy(*[column(key).alias(f"key_{i}") for i, key in enumerate(keys)]).agg(newest, *times)
    return per_key.agg(F.count_if(F.col("newest.deleted") == 0).alias("row_count"), F.max("last_sync_at").alias("last_sync_at"),
                       F.max("last_event_at").alias("last_event_at"))


def measured(spark: SparkSession, target: Row, open_table: Callable[[str, str], DataFrame]) -> DataFrame:
    """The target's row of measures, or of the error that keeps it from being measured."""
    synced = target.freshness_column or SYNCED
    keys = list(target.key_columns or [])
    tolerance = next((w for w in (target.expected_cadence_weeks, target.monitor_frequency_weeks) if w is not None), DEFAULT_CADENCE_WEEKS)
    facts = [target.database_name, target.table_name, float(tolerance), target.is_static]
    error = None
    try:
        df = open_table(target.database_name, target.table_name)
        missing = sorted({c for c in [*keys, synced, target.event_date_column] if c is not None and c not in df.columns})
        if not missing:
            row = table_measures(df, keys, synced, target.event_date_column)
            names = [field.split()[0] for field in DESCRIBED.split(", ")]
            return row.select(*[F.lit(fact).alias(name) for fact, name in zip(facts, names)], F.lit(None).cast("string").alias("error"), "*")
        error = "missing column: " + ", ".join(missing)
    except LookupError:
        error = "missing table"
    except AnalysisException as problem:  # an unreadable table or a key that can't be grouped
        error = str(problem).splitlines()[0]
    return spark.createDataFrame([(*facts, error, None, None, None)], DESCRIBED)


def check_targets(spark: SparkSession, targets: Iterable[Row], open_table: Callable[[str, str], DataFrame], as_of) -> DataFrame:
    """One verdict for each target, by its own key, time columns and cadence.

    ``open_table`` takes a database and a table name and raises ``LookupError`` where there is no such table.  A target whose
    table or columns are missing warns and says why; the others are judged as in :func:`table_freshness`.  Static tables are
    always ok."""
    rows = [measured(spark, target, open_table) for target in targets]
    if not rows:
        rows = [spark.createDataFrame([], DESCRIBED)]
    facts = reduce(DataFrame.unionByName, rows)
    judged = table_freshness(facts.withColumns({"sync_last": F.col("last_sync_at"), "data_last": F.col("last_event_at")}),
                             as_of, F.col("tolerance"), keep=facts.columns)
    status = F.when(F.col("error").isNotNull(), "warn").when(F.col("is_static"), "ok").otherwise(F.col("status"))
    return judged.select("database_name", "table_name", "row_count", "last_sync_at", "last_event_at", status.alias("status"), "error")
