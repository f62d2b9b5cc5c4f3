"""Writing results: idempotent history appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.common import as_of_ts


def append_history(spark: SparkSession, path: str, batch: DataFrame, run_ts, ts_col: str = "run_ts",
                   date_col: str = "run_date", exists: bool = True) -> None:
    """Append ``batch`` stamped with ``run_ts`` to a history table partitioned by
    ``run_date``.  Rows already stored for the same run time are not added again, and
    only that run's date partition is read to check."""
    stamped = batch.withColumn(ts_col, as_of_ts(run_ts)).withColumn(date_col, F.to_date(F.col(ts_col)))
    if exists:
        day = F.to_date(as_of_ts(run_ts))
        stored = spark.read.parquet(path).filter((F.col(date_col) == day) & (F.col(ts_col) == as_of_ts(run_ts)))
        stored = stored.select(*[F.col(c).alias(f"__s_{c}") for c in stamped.columns])
        same = [stamped[c].eqNullSafe(stored[f"__s_{c}"]) for c in stamped.columns]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        stamped = stamped.join(stored, cond, "left_anti")
    stamped.write.mode("append").partitionBy(date_col).parquet(path)
