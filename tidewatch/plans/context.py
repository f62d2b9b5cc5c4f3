"""Shared wiring for jobs: the tables of one folder, the evaluation time and the
monitored CDC tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.common import parse_event_time, parse_measure
from tidewatch.operators.cdc import ORDERS_SPEC, SALES_SPEC, CdcSpec
from tidewatch.session import configure
from tidewatch.sources import Tables

#: Evaluation time of the bundled sample warehouse (UTC); every job takes its own.
DEFAULT_AS_OF = "2026-07-01 00:00:00"


@dataclass(frozen=True)
class MonitoredTable:
    """A CDC table under watch: its name, key spec, event time and measure."""

    database_name: str
    table_name: str
    spec: CdcSpec
    event_time: str  # "sales_date" is text and parsed; other names are timestamps
    measure: str
    segments: tuple[str, ...]

    def event_ts(self) -> Column:
        if self.event_time == "sales_date":
            return parse_event_time(F.col("sales_date"))
        return F.col(self.event_time)

    def measure_col(self) -> Column:
        if self.measure == "net_sales":
            return parse_measure(F.col("net_sales"))
        return F.col(self.measure).cast("double")


SALES = MonitoredTable("mirror", "sales_cdc", SALES_SPEC, "sales_date", "net_sales",
                       ("platform", "region", "brand", "category", "sku"))
ORDERS = MonitoredTable("mirror", "order_cdc", ORDERS_SPEC, "order_ts", "order_total",
                        ("platform", "customer_ref", "status", "currency"))
MONITORED = (SALES, ORDERS)


class Ctx:
    """Tables of one folder plus the evaluation time."""

    def __init__(self, spark: SparkSession, root: str, as_of: str | None = None):
        configure(spark)
        self.spark = spark
        self.root = root
        self.as_of = as_of or DEFAULT_AS_OF
        self.t = Tables(spark, root)
        self._memo: dict[str, DataFrame] = {}

    def memo(self, key: str, build) -> DataFrame:
        """Build a derived DataFrame once per context, so composed jobs reuse one plan
        (and Spark can reuse its exchanges) instead of rebuilding it."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def table(self, name: str) -> DataFrame:
        return self.t.get(name)

    def monitored(self, mt: MonitoredTable) -> DataFrame:
        return self.t.get(mt.table_name)
