"""Service metrics, host metrics, job runs, cron schedules and vendor status roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.common import as_of_ts, hour_floor

#: Metrics that describe request-serving services.
REQUEST_METRICS = ["request_count", "request_latency_p50", "request_latency_p95", "request_latency_p99", "instance_count"]
#: Utilisation metrics of hosts, with their report names.
HOST_METRICS = {"cpu_utilization": "cpu_pct", "memory_utilization": "memory_pct", "disk_utilization": "disk_pct"}


def _ms(a: Column, b: Column) -> Column:
    """Whole milliseconds from ``b`` to ``a``."""
    return F.floor((F.unix_micros(a) - F.unix_micros(b)) / 1000).cast("long")


def service_metrics(points: DataFrame) -> DataFrame:
    """Hourly requests, 5xx, error rate, latency percentiles and instances per service.

    Identical points count once and NULL values are ignored.  Latencies are the mean
    of per-series hourly means; instances the truncated sum of per-series means.
    """
    p = points.filter(F.col("metric").isin(*REQUEST_METRICS) & F.col("value").isNotNull()).dropDuplicates()
    p = p.withColumn("hour", hour_floor("ts"))
    m, v = F.col("metric"), F.col("value")
    per_series = p.groupBy("service_name", "hour", "series").agg(
        F.sum(F.when(m == "request_count", v)).alias("req"),
        F.sum(F.when((m == "request_count") & (F.col("response_class") == "5xx"), v)).alias("err"),
        F.avg(F.when(m == "request_latency_p50", v)).alias("p50"),
        F.avg(F.when(m == "request_latency_p95", v)).alias("p95"),
        F.avg(F.when(m == "request_latency_p99", v)).alias("p99"),
        F.avg(F.when(m == "instance_count", v)).alias("inst"),
    )
    per_service = per_series.groupBy("service_name", "hour").agg(
        F.coalesce(F.sum("req"), F.lit(0.0)).cast("long").alias("request_count"),
        F.coalesce(F.sum("err"), F.lit(0.0)).cast("long").alias("error_count"),
        F.avg("p50").alias("p50_latency_ms"),
        F.avg("p95").alias("p95_latency_ms"),
        F.avg("p99").alias("p99_latency_ms"),
        F.sum("inst").alias("inst"),
    )
    rate = F.when(F.col("request_count") > 0, F.round(F.col("error_count") * 100.0 / F.col("request_count"), 3)).otherwise(F.lit(0.0))
    return per_service.select(
        "service_name", "hour", "request_count", "error_count", rate.alias("error_rate_pct"),
        "p50_latency_ms", "p95_latency_ms", "p99_latency_ms", F.col("inst").cast("int").alias("instance_count"),
    )


def utilisation_points(points: DataFrame) -> DataFrame:
    return points.filter(F.col("metric").isin(*HOST_METRICS) & F.col("value").isNotNull()).dropDuplicates()


def host_metrics(points: DataFrame) -> DataFrame:
    """Hourly mean CPU, memory and disk per host and instance (3 decimals)."""
    p = utilisation_points(points).withColumn("hour", hour_floor("ts"))
    return p.groupBy(F.col("service_name").alias("host"), F.col("series").alias("instance_id"), "hour").agg(
        *[F.round(F.avg(F.when(F.col("metric") == k, F.col("value"))), 3).alias(name) for k, name in HOST_METRICS.items()]
    )


def host_means(points: DataFrame, start: Column, end: Column) -> DataFrame:
    p = utilisation_points(points).filter((F.col("ts") >= start) & (F.col("ts") < end))
    return p.groupBy(F.col("service_name").alias("host")).agg(
        *[F.avg(F.when(F.col("metric") == k, F.col("value"))).alias(name) for k, name in HOST_METRICS.items()]
    )


# ---------------------------------------------------------------- jobs


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Executions once.  Redelivered rows are copies, so callers filter first and only what is left is shuffled."""
    return runs.dropDuplicates(["execution"])


def run_duration_ms(runs: DataFrame) -> Column:
    return _ms(F.col("completion_time"), F.coalesce(F.col("start_time"), F.col("create_time")))


def job_duration_baseline(runs: DataFrame, as_of, days: int = 14) -> DataFrame:
    """95th percentile (linear interpolation) of finished run durations per job over ``days``."""
    a = as_of_ts(as_of)
    r = distinct_runs(runs.filter(
        (F.col("create_time") >= a - F.make_interval(days=F.lit(days))) & (F.col("create_time") < a)
        & F.col("completion_time").isNotNull()
    ))
    return r.groupBy("job_name").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.percentile(run_duration_ms(r).cast("double"), 0.95).alias("p95_ms"),
    )


def job_status(runs: DataFrame, baseline: DataFrame, as_of, min_stuck_ms: int = 900_000, factor: float = 3.0) -> DataFrame:
    """Current state of each job from its newest execution created at or before ``as_of``."""
    a = as_of_ts(as_of)
    r = distinct_runs(runs.filter(F.col("create_time") <= a))
    w = Window.partitionBy("job_name").orderBy(F.desc("create_time"), F.desc("execution"))
    newest = r.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    j = newest.join(baseline.select("job_name", "p95_ms"), "job_name", "left")
    started = F.coalesce("start_time", "create_time")
    finished = F.col("completion_time").isNotNull()
    elapsed = F.greatest(F.lit(0), _ms(a, started))
    limit = F.greatest(F.lit(float(min_stuck_ms)), F.coalesce(F.col("p95_ms") * factor, F.lit(0.0)))
    status = (
        F.when(finished & (F.col("cancelled_count") > 0), "cancelled")
        .when(finished & (F.col("failed_count") > 0), "failed")
        .when(finished, "succeeded")
        .when(elapsed > limit, "stuck")
        .otherwise("running")
    )
    return j.select(
        "job_name", "execution", status.alias("job_status"),
        F.when(finished, F.when(status == "succeeded", 0).otherwise(1)).cast("int").alias("exit_code"),
        F.when(finished, run_duration_ms(j)).otherwise(elapsed).cast("long").alias("duration_ms"),
        F.when(finished, F.col("completion_time")).otherwise(started).alias("last_execution_at"),
    )


def job_executions(runs: DataFrame, as_of, days: int = 2, limit: int = 200) -> DataFrame:
    """Each job's runs of the last ``days``, newest first, at most ``limit``."""
    a = as_of_ts(as_of)
    r = distinct_runs(runs.filter((F.col("create_time") > a - F.make_interval(days=F.lit(days))) & (F.col("create_time") <= a)))
    w = Window.partitionBy("job_name").orderBy(F.desc("create_time"), F.desc("execution"))
    ranked = r.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    running = F.col("completion_time").isNull()
    state = F.when(running, "running").when((F.col("failed_count") > 0) | (F.col("cancelled_count") > 0), "failed").otherwise("succeeded")
    return ranked.select("job_name", F.col("rank").cast("int"), "execution", "create_time", state.alias("state"),
                         F.when(~running, run_duration_ms(ranked)).alias("duration_ms"))


def failed_runs(runs: DataFrame, as_of) -> DataFrame:
    """Failed runs that had ended by ``as_of``, with the number of runs of the job that have failed in a row."""
    ended = distinct_runs(runs.filter(F.col("completion_time") <= as_of_ts(as_of)))
    ended = ended.withColumn("failed", (F.col("failed_count") > 0) | (F.col("cancelled_count") > 0))
    order = Window.orderBy("completion_time", "execution").rowsBetween(Window.unboundedPreceding, 0)
    ended = ended.withColumn("streak", F.count_if(~F.col("failed")).over(order.partitionBy("job_name")))
    failures = F.count_if("failed").over(order.partitionBy("job_name", "streak"))
    return ended.withColumn("failures_in_a_row", failures).filter("failed")


def duration_p95_between(runs: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
    r = distinct_runs(runs.filter((F.col("completion_time") >= start) & (F.col("completion_time") < end)))
    return r.groupBy("job_name").agg(F.percentile(run_duration_ms(r).cast("double"), 0.95).alias(name))


# ---------------------------------------------------------------- schedules


def schedule_targets(schedules: DataFrame) -> DataFrame:
    """Target type and name of each scheduler job, and its last attempt."""
    uri = F.col("http_uri")
    job = F.regexp_extract(uri, r"/jobs/([^/:?#]+):run$", 1)
    target_type = (
        F.when(uri.isNotNull(), F.when(job != "", "cloud_run_job").otherwise("http"))
        .when(F.col("pubsub_topic").isNotNull(), "pubsub")
        .when(F.col("app_engine_uri").isNotNull(), "app_engine")
    )
    target_name = (
        F.when(uri.isNotNull(), F.when(job != "", job))
        .when(F.col("pubsub_topic").isNotNull(), F.regexp_extract("pubsub_topic", r"([^/]*)$", 1))
    )
    last = (
        F.when(F.col("last_attempt_at").isNull(), "never run")
        .when(F.col("status_code") == 0, "ok")
        .otherwise(F.concat(F.lit("error (code "), F.col("status_code").cast("string"), F.lit(")")))
    )
    return schedules.select("*", target_type.alias("target_type"), target_name.cast("string").alias("target_name"),
                            last.alias("last_attempt"))


_CRON_FIELDS = [("minute", 0, 59), ("hour", 0, 23), ("dom", 1, 31), ("month", 1, 12), ("dow", 0, 7)]
_ITEM = r"^(\*|\d+|\d+-\d+)(/\d+)?$"


def _cron_field(text: Column, lo: int, hi: int) -> tuple[Column, Column]:
    """``(allowed values, valid)`` of one cron field with lists, ranges and steps."""
    items = F.split(text, ",", -1)

    def bounds(item):
        base = F.regexp_extract(item, r"^([^/]*)", 1)
        step_txt = F.regexp_extract(item, r"/(\d+)$", 1)
        has_step = step_txt != ""
        step = F.when(has_step, step_txt.cast("int")).otherwise(F.lit(1))
        a = F.when(base == "*", F.lit(lo)).otherwise(F.regexp_extract(base, r"^(\d+)", 1).cast("int"))
        b = (
            F.when(base == "*", F.lit(hi))
            .when(base.contains("-"), F.regexp_extract(base, r"-(\d+)$", 1).cast("int"))
            .when(has_step, F.lit(hi))
            .otherwise(a)
        )
        return a, b, step

    def ok(item):
        a, b, step = bounds(item)
        return item.rlike(_ITEM) & (a >= lo) & (b <= hi) & (a <= b) & (step >= 1)

    def values(item):
        a, b, step = bounds(item)
        return F.when(ok(item), F.sequence(a, b, step)).otherwise(F.array().cast("array<int>"))

    allowed = F.array_distinct(F.flatten(F.transform(items, values)))
    valid = (F.size(items) > 0) & F.forall(items, ok)
    return allowed, valid


def parse_cron(schedule: Column) -> Column:
    """Five-field cron text to ``struct(valid, minute, hour, dom, month, dow, dom_any, dow_any)``;
    weekday 7 is Sunday like 0."""
    fields = F.split(F.trim(F.regexp_replace(schedule, r"\s+", " ")), " ", -1)
    parts = {}
    valid = F.size(fields) == 5
    for i, (name, lo, hi) in enumerate(_CRON_FIELDS):
        f = F.coalesce(F.try_element_at(fields, F.lit(i + 1)), F.lit(""))
        allowed, ok = _cron_field(f, lo, hi)
        if name == "dow":
            allowed = F.array_distinct(F.transform(allowed, lambda d: F.when(d == 7, 0).otherwise(d)))
        parts[name] = allowed
        parts[f"{name}_any"] = f.startswith("*")
        valid = valid & ok
    return F.struct(
        valid.alias("valid"),
        parts["minute"].alias("minute"), parts["hour"].alias("hour"), parts["dom"].alias("dom"),
        parts["month"].alias("month"), parts["dow"].alias("dow"),
        parts["dom_any"].alias("dom_any"), parts["dow_any"].alias("dow_any"),
    )


def matching_days(cron: Column, start: Column) -> Column:
    """The next days, from ``start`` on, on which the parsed ``cron`` runs.

    Thirteen months that it allows always hold the next one, since even 29 February returns within eight years.  Thirteen days
    are more than enough to pass over those whose only time is skipped by clocks."""
    def runs_on(day):
        dom_ok, dow_ok = F.array_contains(cron["dom"], F.dayofmonth(day)), F.array_contains(cron["dow"], F.dayofweek(day) - 1)
        return (F.when(cron["dom_any"] & cron["dow_any"], True).when(cron["dom_any"], dow_ok).when(cron["dow_any"], dom_ok)
                .otherwise(dom_ok | dow_ok))

    first = F.trunc(start, "month")
    months = F.sequence(first, F.add_months(first, 13 * 12), F.expr("INTERVAL 1 MONTH"))
    allowed = F.slice(F.filter(months, lambda month: F.array_contains(cron["month"], F.month(month))), 1, 13)
    days = F.flatten(F.transform(allowed, lambda month: F.sequence(F.greatest(month, start), F.last_day(month))))
    return F.slice(F.filter(days, runs_on), 1, 13)


def next_cron_time(df: DataFrame, after_col: str, cron_col: str, tz_col: str) -> DataFrame:
    """Adds ``next_due``: the first time strictly after ``after_col`` whose wall-clock
    time in ``tz_col`` (UTC when NULL) matches the parsed cron ``cron_col``.

    Each row expands to the next few days on which the schedule runs; per day the first
    matching minute is found from the sorted hour and minute lists.
    """
    tz = F.coalesce(F.col(tz_col), F.lit("UTC"))
    local = F.from_utc_timestamp(F.col(after_col), tz)
    base = df.withColumn("__id", F.monotonically_increasing_id()).withColumn("__local", local)
    days = base.select(
        "__id", "__local", F.col(after_col).alias("__after"), F.col(cron_col).alias("__c"), tz.alias("__tz"),
        F.explode(matching_days(F.col(cron_col), F.to_date("__local"))).alias("__day"),
    )
    c = F.col("__c")
    hours = F.array_sort(c["hour"])
    minutes = F.array_sort(c["minute"])
    same_day = F.col("__day") == F.to_date("__local")
    sh, sm = F.hour("__local"), F.minute("__local")
    later_minutes = F.filter(minutes, lambda m: m > sm)
    first_h_today = F.when(F.array_contains(hours, sh) & (F.size(later_minutes) > 0), sh).otherwise(
        F.try_element_at(F.filter(hours, lambda h: h > sh), F.lit(1)))
    first_m_today = F.when(first_h_today == sh, F.try_element_at(later_minutes, F.lit(1))).otherwise(F.try_element_at(minutes, F.lit(1)))
    h = F.when(same_day, first_h_today).otherwise(F.try_element_at(hours, F.lit(1)))
    m = F.when(same_day, first_m_today).otherwise(F.try_element_at(minutes, F.lit(1)))

    def to_utc(hh, mm):
        local_due = F.make_timestamp_ntz(F.year("__day"), F.month("__day"), F.dayofmonth("__day"), hh, mm, F.lit(0))
        return local_due, F.to_utc_timestamp(local_due.cast("timestamp"), F.col("__tz"))

    local1, due1 = to_utc(h, m)
    # A wall-clock time skipped by a daylight-saving jump does not exist that day; the
    # next allowed hour after it does (clock gaps are whole hours).
    exists = F.from_utc_timestamp(due1, F.col("__tz")).cast("timestamp_ntz") == local1
    h2 = F.try_element_at(F.filter(hours, lambda x: x > h), F.lit(1))
    local2, due2 = to_utc(h2, F.try_element_at(minutes, F.lit(1)))
    exists2 = F.from_utc_timestamp(due2, F.col("__tz")).cast("timestamp_ntz") == local2
    # Where clocks are set back, an hour occurs twice: a time of it that has passed comes again, and so do
    # the minutes before the current one.
    hour = F.expr("INTERVAL 1 HOUR")

    def again(local_due, due):
        return F.when(F.from_utc_timestamp(due + hour, F.col("__tz")).cast("timestamp_ntz") == local_due, due + hour)

    due1 = F.when(due1 > F.col("__after"), due1).otherwise(again(local1, due1))
    repeats = F.from_utc_timestamp(F.col("__after") + hour, F.col("__tz")) == F.col("__local")
    repeated = F.when(same_day & repeats & F.array_contains(hours, sh), again(*to_utc(sh, F.try_element_at(minutes, F.lit(1)))))
    due = F.least(F.when(exists, due1).when(h2.isNotNull() & exists2, due2), repeated)
    firsts = (
        days.filter(same_day | (h.isNotNull() & m.isNotNull()))
        .select("__id", due.alias("due"))
        .groupBy("__id").agg(F.min("due").alias("next_due"))
    )
    return base.join(firsts, "__id", "left").drop("__id", "__local")


def next_due(schedules: DataFrame, after_col: str) -> DataFrame:
    """Adds ``next_due`` to schedules with valid cron text: when each runs next after ``after_col``."""
    parsed = schedules.withColumn("__cron", parse_cron(F.col("schedule"))).filter(F.col("__cron.valid"))
    return next_cron_time(parsed, after_col, "__cron", "time_zone")


# ---------------------------------------------------------------- vendor status

_INDICATOR_SCHEMA = T.StructType([
    T.StructField("status", T.StructType([T.StructField("indicator", T.StringType())])),
    T.StructField("components", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("status", T.StringType())]))),
])
_FEED_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("affected_products", T.ArrayType(T.StructType([T.StructField("title", T.StringType())]))),
]))
#: Status-page indicators to provider status.
INDICATOR_STATUS = {"none": "operational", "minor": "degraded", "major": "partial_outage", "critical": "major_outage"}
#: Incident severities to provider status.
SEVERITY_STATUS = {"high": "major_outage", "medium": "partial_outage", "low": "degraded"}
#: Provider statuses, worst first.
STATUS_SEVERITY_ORDER = ["major_outage", "partial_outage", "degraded", "unknown", "operational"]


def _mapping(col: Column, mapping: dict) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), col)


def provider_status(payloads: DataFrame) -> DataFrame:
    """Provider status at each poll of a status page or incident feed."""
    p = payloads.filter(F.col("format").isin("status_indicator", "incident_feed"))
    ind = F.from_json("body", _INDICATOR_SCHEMA)
    feed = F.from_json("body", _FEED_SCHEMA)
    is_obj = F.json_object_keys("body").isNotNull()
    ok_http = F.col("http_status") == 200
    ind_status = F.coalesce(_mapping(ind["status"]["indicator"], INDICATOR_STATUS), F.lit("unknown"))
    ind_components = F.transform(F.filter(F.coalesce(ind["components"], F.array()), lambda c: c["status"] != "operational"),
                                 lambda c: c["name"])
    open_incidents = F.filter(feed, lambda i: i["end"].isNull())
    sev_rank = F.array_min(F.filter(F.transform(open_incidents, lambda i: F.array_position(
        F.array(*[F.lit(s) for s in ["high", "medium", "low"]]), F.coalesce(i["severity"], F.lit("")))), lambda r: r > 0))
    worst = F.when(sev_rank > 0, F.element_at(F.array(*[F.lit(SEVERITY_STATUS[s]) for s in ["high", "medium", "low"]]), sev_rank.cast("int")))
    feed_status = F.coalesce(worst, F.lit("operational"))
    feed_components = F.array_sort(F.array_distinct(F.filter(F.flatten(F.transform(
        open_incidents, lambda i: F.transform(F.coalesce(i["affected_products"], F.array()), lambda x: x["title"]))),
        lambda t: t.isNotNull())))
    is_ind = F.col("format") == "status_indicator"
    parsed_ok = ok_http & F.when(is_ind, is_obj & ind["status"]["indicator"].isNotNull()).otherwise(feed.isNotNull() & F.ltrim("body").startswith("["))
    empty = F.array().cast("array<string>")
    return p.select(
        "provider",
        F.col("fetched_at").alias("polled_at"),
        F.when(~parsed_ok, "unknown").when(is_ind, ind_status).otherwise(feed_status).alias("overall_status"),
        F.when(~parsed_ok, empty).when(is_ind, ind_components).otherwise(feed_components).alias("affected_components"),
    )


def account_status(payloads: DataFrame) -> DataFrame:
    """Whether a vendor account is usable at each balance or key probe."""
    p = payloads.filter(F.col("format").isin("credit_balance", "key_probe"))
    is_obj = F.json_object_keys("body").isNotNull()
    err = F.get_json_object("body", "$.error.type")
    bal = F.get_json_object("body", "$.balance").try_cast("double")
    cur = F.get_json_object("body", "$.currency")
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http "), F.col("http_status").cast("string")))
        .when(~is_obj, "unparseable")
        .when(err == "invalid_api_key", "rejected key")
        .when(err.isNotNull(), F.concat(F.lit("api error: "), err))
        .when(bal <= 0, "balance <= 0")
    )
    ok_body = (F.col("http_status") == 200) & is_obj
    note = F.when(ok_body & bal.isNotNull(), F.concat(F.lit("balance "), F.format_string("%.2f", bal), F.lit(" "), F.coalesce(cur, F.lit(""))))
    return p.select(
        "provider", F.col("fetched_at").alias("polled_at"),
        F.when(reason.isNotNull(), "major_outage").otherwise("operational").alias("overall_status"),
        reason.alias("reason"), note.alias("note"),
    )
