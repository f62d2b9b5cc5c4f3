"""Tables written between the steps of a job, which cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import run_folder


#: Whether Spark deletes the shuffle files of a query when it ends, not when its objects are collected some time later.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    The shuffle files of the write are deleted at once, so the steps of a job do not add up on disk.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of a few numbers that may be broadcast; larger tables are joined by a shuffle.
BROADCAST_ROWS = 4_000_000


def sized(ids: DataFrame) -> DataFrame:
    """``ids``, a stored table of a few numbers a row, marked for broadcast if it is small enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
