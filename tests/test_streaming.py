"""Streaming forms equal their batch twins, whatever the batch split, and resume."""

import os

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import norm, sort_key
from tidewatch.plans import alerts
from tidewatch.plans.context import Ctx


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=sort_key)


def split_files(spark, df, folder, parts=5):
    """Write ``df`` as several files in shuffled row order, one stream batch each."""
    df.withColumn("__r", F.rand(7)).orderBy("__r").drop("__r").repartition(parts).write.mode("overwrite").parquet(folder)
    return folder


def test_candidates_are_derived_from_logs(spark, sf001):
    ctx = Ctx(spark, sf001)
    assert alerts.suppression_candidates(ctx).columns == ["alert_type", "service_name", "at"]


class KeptState:
    """The state of one key, kept between calls as a stream does."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value
