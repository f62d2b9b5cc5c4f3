"""Reading the monitored and state tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Declared schema of the sales CDC feed, used where a job must not trust the files.
SALES_CDC_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("sales_date", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("net_sales", T.StringType()),
        T.StructField("_peerdb_version", T.LongType()),
        T.StructField("_peerdb_is_deleted", T.ByteType()),
        T.StructField("_peerdb_synced_at", T.TimestampType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).sales_cdc``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)
