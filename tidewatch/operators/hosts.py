"""Hosts: hourly utilisation beside the name and state that the newest instance listing gives them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.common import hour_floor, strip_ws
from tidewatch.operators.telemetry import HOST_METRICS, utilisation_points


def host_health(listing: DataFrame, points: DataFrame) -> DataFrame:
    """One row per instance and hour with a listing row or a utilisation value.

    Name and state come from the newest listing row polled before the hour's end, however old it is.  Both sides are first
    reduced to one row per instance and hour, so the search for that row sorts hours, not points."""
    key = ["instance_id", "hour"]
    tag = F.struct("polled_at", "state", strip_ws("name_tag").alias("name"))
    polls = listing.groupBy("instance_id", hour_floor("polled_at").alias("hour")).agg(F.max(tag).alias("poll"))
    means = utilisation_points(points).groupBy(F.col("series").alias("instance_id"), hour_floor("ts").alias("hour")).agg(
        *[F.round(F.avg(F.when(F.col("metric") == metric, F.col("value"))), 3).alias(name) for metric, name in HOST_METRICS.items()])
    hours = polls.unionByName(means, allowMissingColumns=True).groupBy(*key).agg(
        F.max("poll").alias("poll"), *[F.max(name).alias(name) for name in HOST_METRICS.values()])
    so_far = Window.partitionBy("instance_id").orderBy("hour")
    known = hours.withColumn("poll", F.last("poll", ignorenulls=True).over(so_far))
    name = F.when(F.col("poll.name") != "", F.col("poll.name"))
    return known.select(*key, F.coalesce(name, "instance_id").alias("host"), F.col("poll.state").alias("state"), *HOST_METRICS.values())


def running_hosts(health: DataFrame) -> DataFrame:
    """``(name)`` of every host with an instance that was running in its latest hour."""
    latest = health.groupBy("instance_id").agg(F.max_by(F.struct("host", "state"), "hour").alias("now"))
    return latest.where("now.state = 'running'").select(F.col("now.host").alias("name")).distinct()
