"""The registry of services, jobs, schedules and hosts that monitoring knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_SCHEMA = "name string, active boolean, kind string"
REGISTRY_KEY = ["kind", "name"]


def synced_registry(stored: DataFrame, listing: DataFrame, complete: bool = True) -> DataFrame:
    """The registry after a listing ``(kind, name, active)``, with ``added`` for entries that it did not have.

    New entries take the state that the listing gives them.  A known schedule follows the listing; any other known entry stays as
    it is, since people may have switched it off.  Entries that are no longer listed become inactive, but only if the listing was
    complete, and only those of a kind that it holds."""
    old = stored.select(*REGISTRY_KEY, F.col("active").alias("was"))
    now = listing.groupBy(*REGISTRY_KEY).agg(F.max("active").alias("listed"))
    kinds = listing.select("kind").distinct().withColumn("covered", F.lit(True))
    both = old.join(now, REGISTRY_KEY, "full_outer").join(F.broadcast(kinds), "kind", "left")
    gone = F.col("listed").isNull() & F.coalesce("covered", F.lit(False)) & F.lit(complete)
    follows = F.col("listed").isNotNull() & ((F.col("kind") == "schedule") | F.col("was").isNull())
    active = F.when(gone, False).when(follows, F.col("listed")).otherwise(F.col("was"))
    return both.select(*REGISTRY_KEY, active.alias("active"), F.col("was").isNull().alias("added"))


def unknown_entries(stored: DataFrame, names: DataFrame, kind: str) -> DataFrame:
    """Registrations, inactive until someone switches them on, for ``names`` that the registry doesn't have."""
    found = names.select("name", F.lit(False).alias("active"), F.lit(kind).alias("kind"))
    return found.join(stored, REGISTRY_KEY, "left_anti").select("name", "active", "kind")
