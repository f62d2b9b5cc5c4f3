"""Parquet tables that scheduled runs keep below one folder, so that each run builds on the earlier ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.sources.sinks import append_history


class StoredTables:
    """Named tables below ``folder``, each partitioned by one column.  One run writes to a table at a time.

    Key and partition columns are never NULL.  A table that no run has written yet is empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _file_system(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop_path

    def exists(self, name: str) -> bool:
        files, path = self._file_system(self.path(name))
        return files.exists(path)

    def read(self, name: str, schema: StructType) -> DataFrame:
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def append_run(self, name: str, rows: DataFrame, run_ts, ts_col: str = "run_ts", date_col: str = "run_date") -> None:
        """Add the rows of one run, stamped with its time.  The same run again adds nothing."""
        append_history(self.spark, self.path(name), rows, run_ts, ts_col, date_col, exists=self.exists(name))

    def upsert(self, name: str, rows: DataFrame, key: list[str], partition: str) -> None:
        """Replace the stored rows that share a key with ``rows``, and add the others.

        ``rows`` has one row per key, and a key stays in its partition.  Only partitions in which a row changes are written
        again, from a staged copy that is deleted once they are in place; all others keep their files."""
        schema = StructType(sorted(rows.schema.fields, key=lambda field: field.name == partition))
        staged = self.path(f"_staged/{name}-{uuid.uuid4().hex}")
        rows.write.parquet(f"{staged}/rows")
        rows = self.spark.read.schema(schema).parquet(f"{staged}/rows")
        within = lambda df, values: df.where(F.col(partition).isin(values))
        partitions = lambda df: [row[0] for row in df.select(partition).distinct().collect()]

        stored = within(self.read(name, schema), partitions(rows))
        changed = partitions(rows.subtract(stored))
        if changed:
            merged = within(stored, changed).join(rows, key, "left_anti").unionByName(within(rows, changed))
            merged.hint("rebalance", partition).write.parquet(f"{staged}/merged")
            merged = self.spark.read.schema(schema).parquet(f"{staged}/merged")
            writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(partition).parquet(self.path(name))
        files, path = self._file_system(staged)
        files.delete(path, True)
