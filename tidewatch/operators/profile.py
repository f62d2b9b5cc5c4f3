"""Column profiles: measures, dates, segment candidates, samples and cadences.

Every profile handles all columns of a table in one scan: columns are unpivoted
to ``(column, value)`` pairs inside the map stage and reduced by a partial
aggregate, so one wide table is one job, not one query per column.  Per-column
value lists are only gathered after an exact cardinality gate, so no task ever
holds the values of a high-cardinality column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.common import MICROS_PER_DAY, as_of_ts, parse_event_time, parse_measure, utc_day
from tidewatch.operators.cdc import exact_money

#: Days of history that define "recent" business activity for segments.
LOOKBACK_DAYS = 365


def unpivot_values(df: DataFrame, columns: dict[str, Column], name: str = "column_name") -> DataFrame:
    """``(column_name, value)`` rows for the given named columns, NULL values dropped."""
    pairs = F.array(*[F.struct(F.lit(k).alias(name), v.cast("string").alias("value")) for k, v in columns.items()])
    return df.select(F.inline(pairs)).filter(F.col("value").isNotNull())


def within_lookback(ts: Column, as_of, days: int) -> Column:
    """``ts`` in ``(as_of - days, as_of]``."""
    a = as_of_ts(as_of)
    return (ts > a - F.make_interval(days=F.lit(days))) & (ts <= a)


def measure_profile(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Sum, min, max, mean, negative and non-null counts of each measure, in one aggregate.

    Sums are exact decimals; total/min/max round half up to 2 decimals, mean to 4.
    Measures without any non-NULL value give no row.
    """
    aggs = []
    for name, m in measures.items():
        dm = exact_money(m)
        aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.round(F.sum(dm), 2).cast("double").alias("total"),
                F.round(F.min(m), 2).alias("min_value"),
                F.round(F.max(m), 2).alias("max_value"),
                F.round(F.avg(dm), 4).cast("double").alias("mean_value"),
                F.count_if(m < 0).alias("negatives"),
                F.count(m).alias("non_null"),
            )
        )
    return df.agg(F.array(*aggs).alias("p")).select(F.inline("p")).filter("non_null > 0")


def date_profile(df: DataFrame, candidates: dict[str, Column], as_of) -> DataFrame:
    """Range, non-null count, count later than ``as_of + 1 day`` and distinct days since
    ``as_of - 90 days`` of each candidate time column, in one aggregate."""
    a = as_of_ts(as_of)
    aggs = []
    for name, ts in candidates.items():
        aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.min(ts).alias("min_ts"),
                F.max(ts).alias("max_ts"),
                F.count(ts).alias("non_null"),
                F.count_if(ts > a + F.expr("INTERVAL 1 DAY")).alias("future"),
                F.count_distinct(F.when(ts >= a - F.expr("INTERVAL 90 DAYS"), utc_day(ts))).cast("int").alias("recent_days"),
            )
        )
    return df.agg(F.array(*aggs).alias("p")).select(F.inline("p"))


def value_counts(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Row count per ``(column_name, value)``; partial aggregation happens map-side."""
    return unpivot_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def segment_profile(df: DataFrame, columns: dict[str, Column], min_values: int = 3, max_values: int = 65,
                    top_k: int = 8, max_len: int = 64) -> DataFrame:
    """Exact distinct count per text column; for columns with ``min..max`` values the
    ``top_k`` most frequent (ties by value), cut to ``max_len`` characters."""
    counts = value_counts(df, columns)
    card = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    eligible = card.filter(F.col("n_distinct").between(min_values, max_values)).select("column_name")
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    top = (
        counts.join(eligible, "column_name", "left_semi")
        .withColumn("rk", F.row_number().over(w))
        .filter(F.col("rk") <= top_k)
        .groupBy("column_name")
        .agg(F.array_sort(F.collect_list(F.struct("rk", F.substring("value", 1, max_len).alias("v")))).alias("t"))
        .select("column_name", F.transform("t", lambda x: x["v"]).alias("top_values"))
    )
    return card.join(top, "column_name", "left")


def low_cardinality_samples(df: DataFrame, columns: dict[str, Column], max_values: int = 65,
                            max_len: int = 64) -> DataFrame:
    """Distinct values (at most ``max_len`` characters) of each column that has at most
    ``max_values`` of them, sorted in binary order; larger columns are omitted."""
    values = unpivot_values(df, columns).filter(F.length("value") <= max_len).distinct()
    card = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_values"))
    kept = card.filter(F.col("n_values") <= max_values)
    samples = (
        values.join(kept.select("column_name"), "column_name", "left_semi")
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("value")).alias("sample_values"))
    )
    return kept.join(samples, "column_name").select("column_name", F.col("n_values").cast("int"), "sample_values")


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Approximate distinct non-NULL count of every column.

    Columns are unpivoted to ``(column_name, value)`` in the map stage and estimated by one grouped theta
    sketch of 16,384 hashes, so each column keeps a single sketch however wide the table is.  Counts below
    that size are exact, larger ones are within about two percent.
    """
    sketch = F.expr("theta_sketch_estimate(theta_sketch_agg(xxhash64(value), 14))")
    found = unpivot_values(df, {c: F.col(c) for c in df.columns}).groupBy("column_name").agg(sketch.cast("double").alias("n"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(found, "column_name", "left").select("column_name", F.coalesce("n", F.lit(0.0)).alias("approx_distinct"))


def active_day_gaps(df: DataFrame, event_ts: Column, columns: dict[str, Column], as_of, lookback_days: int = 180) -> DataFrame:
    """Each segment value's active days over the lookback (``__day``) with the days since the one before (``gap``)."""
    scoped = df.filter(within_lookback(event_ts, as_of, lookback_days)).withColumn("__day", utc_day(event_ts))
    days = (
        scoped.select(
            "__day",
            F.inline(F.array(*[F.struct(F.lit(k).alias("variable"), v.cast("string").alias("value")) for k, v in columns.items()])),
        )
        .filter(F.col("value").isNotNull())
        .select("variable", "value", "__day")
        .distinct()
    )
    w = Window.partitionBy("variable", "value").orderBy("__day")
    return days.withColumn("gap", F.datediff("__day", F.lag("__day").over(w))).filter(F.col("gap").isNotNull())


def infer_cadence(df: DataFrame, event_ts: Column, columns: dict[str, Column], as_of, lookback_days: int = 180,
                  min_gaps: int = 3, lo_weeks: float = 0.14, hi_weeks: float = 8.0) -> DataFrame:
    """How often each segment value reports: the median gap in days between its
    distinct active days over the lookback, in weeks, clamped and rounded to 3 decimals.
    Values with fewer than ``min_gaps`` gaps give no row."""
    return (
        active_day_gaps(df, event_ts, columns, as_of, lookback_days)
        .groupBy("variable", "value")
        .agg(F.count(F.lit(1)).cast("int").alias("gaps"), F.median("gap").alias("median_gap"))
        .filter(F.col("gaps") >= min_gaps)
        .select(
            "variable",
            "value",
            "gaps",
            F.round(F.least(F.greatest(F.col("median_gap") / 7.0, F.lit(lo_weeks)), F.lit(hi_weeks)), 3).alias("cadence_weeks"),
        )
    )


def cadence_drift(gaps: DataFrame, as_of, recent: int = 5, min_learned: int = 3, factor: float = 2.0, floor_days: int = 3) -> DataFrame:
    """Segment values that report ``factor`` times slower or faster than they used to and are not late yet.

    ``gaps`` comes from ``active_day_gaps``.  The median of the last ``recent`` gaps is compared with that of all
    earlier ones, of which there must be ``min_learned``.  A value is late once its last active day is further back
    than its learned gap and ``floor_days``."""
    newest = Window.partitionBy("variable", "value").orderBy(F.desc("__day"))
    is_recent = F.col("n") <= recent
    found = gaps.withColumn("n", F.row_number().over(newest)).groupBy("variable", "value").agg(
        F.median(F.when(~is_recent, F.col("gap"))).alias("learned_gap_days"),
        F.median(F.when(is_recent, F.col("gap"))).alias("recent_gap_days"),
        F.count_if(~is_recent).alias("learned"),
        F.max("__day").alias("last_day"),
    )
    ratio = F.col("recent_gap_days") / F.col("learned_gap_days")
    quiet = F.unix_micros(as_of_ts(as_of)) - F.unix_micros(F.col("last_day").cast("timestamp"))
    on_time = quiet <= F.greatest("learned_gap_days", F.lit(float(floor_days))) * MICROS_PER_DAY
    direction = F.when(F.col("ratio") >= factor, "slower").when(F.col("ratio") <= 1 / factor, "faster")
    return (
        found.filter((F.col("learned") >= min_learned) & on_time)
        .select("variable", "value", "learned_gap_days", "recent_gap_days", ratio.alias("ratio"))
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )


def sales_event_time(df: DataFrame) -> Column:
    return parse_event_time(F.col("sales_date"))


__all__ = [
    "LOOKBACK_DAYS",
    "MICROS_PER_DAY",
    "active_day_gaps",
    "approx_cardinality",
    "cadence_drift",
    "date_profile",
    "infer_cadence",
    "low_cardinality_samples",
    "measure_profile",
    "parse_measure",
    "sales_event_time",
    "segment_profile",
    "unpivot_values",
    "value_counts",
    "within_lookback",
]
