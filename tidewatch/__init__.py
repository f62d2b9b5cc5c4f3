"""tidewatch: data-observability operators on Spark.

Operators are functions of DataFrames and an explicit evaluation time (``as_of``)
that return DataFrames.  They profile tables, learn how often each segment
reports, judge freshness, volume, coverage and schema drift, reconcile CDC
totals, roll up service telemetry, job runs, logs and spend, detect anomalies and
turn findings into deduplicated alerts, incidents and reports.
"""

__version__ = "0.1.0"
