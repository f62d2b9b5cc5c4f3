"""Table sources: named Parquet tables under one root folder."""

from tidewatch.sources.tables import SALES_CDC_SCHEMA, Tables, read_table

__all__ = ["SALES_CDC_SCHEMA", "Tables", "read_table"]
