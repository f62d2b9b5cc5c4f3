"""Log correlation: flattened lines, timeouts, headlines, endpoint roll-ups,
error attribution, background errors, bursts and failure reasons.

Interval tests ("was this line written while that failed request ran?") are
equi-joins on ``(service, minute bucket)`` with a range condition: each failed
request is expanded to the few minute buckets its span touches, so no join
compares all pairs of a service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.common import (
    ERROR_WORDS,
    WHITESPACE,
    as_of_ts,
    endpoint_template,
    has_error_word,
    headline,
    hour_floor,
    is_error_severity,
    log_line,
    parse_seconds,
    strip_ws,
)

#: Request timeout of a service, seconds, when none is configured.
DEFAULT_TIMEOUT_S = 300


def distinct_entries(logs: DataFrame) -> DataFrame:
    """One row per ``log_id`` (redelivered entries are identical copies)."""
    return logs.dropDuplicates(["log_id"])


def enrich(logs: DataFrame) -> DataFrame:
    """Adds ``line``, ``is_request``, ``status``, ``latency_s``, ``endpoint``, ``is_error``
    (ERROR or worse) and ``severity_d`` (NULL as DEFAULT)."""
    req = F.col("http_request")
    return logs.withColumns({
        "line": log_line(F.col("payload"), req),
        "is_request": req.isNotNull(),
        "status": req.getField("status"),
        "latency_s": F.when(req.isNotNull(), parse_seconds(F.coalesce(req.getField("latency"), F.lit("")))),
        "endpoint": endpoint_template(req.getField("url")),
        "is_error": is_error_severity(F.col("severity")),
        "severity_d": F.coalesce(F.col("severity"), F.lit("DEFAULT")),
    })


def in_window(df: DataFrame, as_of, hours: int = 24) -> DataFrame:
    a = as_of_ts(as_of)
    return df.filter((F.col("ts") > a - F.make_interval(hours=F.lit(hours))) & (F.col("ts") <= a))


def request_note(payload: Column) -> Column:
    """A request's own note, trimmed: ``message`` or ``msg`` of a JSON object, or the text of any other payload."""
    def field(path):
        v = F.get_json_object(payload, path)
        return F.when(v != "", v)

    return strip_ws(F.coalesce(field("$.message"), field("$.msg"), F.when(F.json_object_keys(payload).isNull(), payload), F.lit("")))


def timeout_flag(df: DataFrame, limit_s: float = DEFAULT_TIMEOUT_S) -> Column:
    """A 5xx request is a timeout if 504, noted as a maximum request timeout, or
    within 5 s of the limit."""
    return (
        (F.col("status") >= 500)
        & ((F.col("status") == 504)
           | F.lower(F.coalesce(F.col("payload"), F.lit(""))).contains("maximum request timeout")
           | (F.col("latency_s") >= limit_s - 5))
    )


def flatten_logs(logs: DataFrame) -> DataFrame:
    e = enrich(distinct_entries(logs))
    return e.select("log_id", "ts", F.col("severity_d").alias("severity"), "line")


def flag_timeouts(logs: DataFrame, limit_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    e = enrich(distinct_entries(logs.filter(F.col("http_request.status") >= 500)))
    return e.select("log_id", "status", "latency_s", timeout_flag(e, limit_s).alias("timeout"))


def error_headlines(logs: DataFrame) -> DataFrame:
    from tidewatch.functions.common import short_description

    e = enrich(distinct_entries(logs.filter(is_error_severity(F.col("severity")) & F.col("http_request").isNull())))
    h = headline(F.col("line"))
    return e.select("log_id", h.alias("headline")).select("log_id", "headline", short_description(F.col("headline")).alias("short"))


def job_failure_causes(failed: DataFrame, logs: DataFrame) -> DataFrame:
    """The newest error headline that each failed run's job logged while it ran.

    Runs and entries meet by job and hour, and only where the run lasted through the entry's time."""
    errors = enrich(logs.filter((F.col("kind") == "run_job") & is_error_severity(F.col("severity")) & F.col("http_request").isNull()))
    errors = errors.select(F.col("service_name").alias("job_name"), "ts", "log_id", headline(F.col("line")).alias("headline")).filter("headline != ''")
    runs = failed.select("execution", "job_name", F.coalesce("start_time", "create_time").alias("began"), F.col("completion_time").alias("failed_at"),
                         "failures_in_a_row")
    hour = lambda ts: F.floor(F.unix_seconds(ts) / 3600)
    spans = runs.filter("began <= failed_at").withColumn("hour", F.explode(F.sequence(hour("began"), hour("failed_at"))))
    during = spans.join(errors.withColumn("hour", hour("ts")), ["job_name", "hour"]).filter(F.col("ts").between(F.col("began"), F.col("failed_at")))
    causes = during.groupBy("execution").agg(F.max_by("headline", F.struct("ts", "log_id")).alias("cause"))
    return runs.join(causes, "execution", "left").select("execution", "job_name", "failed_at", "cause", "failures_in_a_row")


def error_patterns(logs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Recurring application errors per service: headlines that differ only in case, spacing, numbers and ids are one pattern.

    ``is_new`` marks patterns first seen in the last day."""
    a = as_of_ts(as_of)
    errors = in_window(logs, as_of, days * 24).filter(is_error_severity(F.col("severity")) & F.col("http_request").isNull())
    text = F.regexp_replace(F.lower(headline(F.col("line"))), "[a-z]*[0-9][a-z0-9]*", "#")
    pattern = strip_ws(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))
    yesterday = a - F.expr("INTERVAL 24 HOURS")
    return enrich(distinct_entries(errors)).groupBy("service_name", pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("entries"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count_if(F.col("ts") > yesterday).alias("last_day"), (F.min("ts") > yesterday).alias("is_new"))


def normalize_endpoints(logs: DataFrame) -> DataFrame:
    urls = logs.select(F.col("http_request.url").alias("url")).filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", endpoint_template(F.col("url")).alias("endpoint"))


# ---------------------------------------------------------------- hourly signals


def service_log_signals(logs: DataFrame, min_requests: int = 3, bad_rate: float = 0.5) -> DataFrame:
    """Per service and hour: ERROR-or-worse entries that are not 5xx requests, and
    endpoints failing at least half of at least ``min_requests`` requests."""
    e = enrich(distinct_entries(logs.filter(F.col("kind") == "run_service"))).withColumn("hour", hour_floor("ts"))
    server_error = F.col("is_request") & (F.col("status") >= 500)
    counts = e.groupBy("service_name", "hour").agg(
        F.count_if(F.col("is_error") & ~F.coalesce(server_error, F.lit(False))).alias("error_log_count"))
    per_ep = e.filter("is_request").groupBy("service_name", "hour", F.col("endpoint").alias("path")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors"))
    bad = per_ep.filter((F.col("requests") >= min_requests) & (F.col("errors") >= F.col("requests") * bad_rate))
    lists = bad.groupBy("service_name", "hour").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("errors")).alias("k"), "path", "requests", "errors",
                                             F.round(F.col("errors") * 100.0 / F.col("requests"), 1).alias("error_rate_pct")))).alias("l"))
    out = counts.join(lists, ["service_name", "hour"], "left")
    empty = F.array().cast("array<struct<path:string,requests:bigint,errors:bigint,error_rate_pct:double>>")
    return out.select(
        "service_name", "hour", "error_log_count",
        F.coalesce(F.transform("l", lambda x: F.struct(x["path"].alias("path"), x["requests"].alias("requests"),
                                                       x["errors"].alias("errors"), x["error_rate_pct"].alias("error_rate_pct"))),
                   empty).alias("bad_endpoints"),
    )


# ---------------------------------------------------------------- drill-down over the last day


def attribute_errors(entries: DataFrame, samples: int = 5) -> DataFrame:
    """Application errors tied to the endpoints of their trace's requests; each trace
    counts once per endpoint, only when none of its requests failed."""
    req = entries.filter("is_request").filter(F.col("trace").isNotNull())
    traces = req.groupBy("service_name", "trace").agg(F.max(F.col("status") >= 500).alias("failed"))
    ok_endpoints = req.select("service_name", "trace", "endpoint").distinct().join(
        traces.filter(~F.col("failed")), ["service_name", "trace"], "left_semi")
    errs = entries.filter(~F.col("is_request") & F.col("is_error") & F.col("trace").isNotNull())
    newest = errs.groupBy("service_name", "trace").agg(F.max(F.struct("ts", "log_id", "line")).alias("e"))
    hits = ok_endpoints.join(newest, ["service_name", "trace"])
    counts = hits.groupBy("service_name", "endpoint").agg(F.count(F.lit(1)).alias("logged_errors"))
    w = Window.partitionBy("service_name", "endpoint").orderBy(F.desc("e.ts"), F.desc("e.log_id"))
    top = hits.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= samples).groupBy("service_name", "endpoint").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rk", F.col("e.line").alias("line")))), lambda x: x["line"]).alias("samples"))
    return counts.join(top, ["service_name", "endpoint"])


def _buckets(start: Column, end: Column) -> Column:
    """Minute buckets touched by ``[start, end]``."""
    s = F.floor(F.unix_seconds(start) / 60)
    e = F.floor(F.unix_seconds(end) / 60)
    return F.sequence(s, e)


def failed_request_spans(entries: DataFrame) -> DataFrame:
    """``(service_name, bucket, r_start, r_end, r_log_id)`` of 5xx requests, closed span
    ``[ts, ts + latency + 1 s]`` expanded to minute buckets."""
    r = entries.filter(F.col("is_request") & (F.col("status") >= 500))
    end = F.col("ts") + F.make_interval(secs=(F.col("latency_s") + 1.0).cast("decimal(18,6)"))
    return r.select("service_name", F.col("log_id").alias("r_log_id"), F.col("ts").alias("r_start"), end.alias("r_end"),
                    F.explode(_buckets(F.col("ts"), end)).alias("bucket"))


def background_errors(entries: DataFrame) -> DataFrame:
    """Errors tied to no request trace and outside every failed request's span."""
    req_traces = entries.filter(F.col("is_request") & F.col("trace").isNotNull()).select("service_name", "trace").distinct()
    cand = entries.filter(~F.col("is_request") & F.col("is_error"))
    traced = cand.filter(F.col("trace").isNotNull()).join(req_traces, ["service_name", "trace"], "left_anti")
    cand = cand.filter(F.col("trace").isNull()).unionByName(traced)
    cand = cand.withColumn("bucket", F.floor(F.unix_seconds("ts") / 60))
    spans = failed_request_spans(entries)
    cond = [cand.service_name == spans.service_name, cand.bucket == spans.bucket,
            cand.ts >= spans.r_start, cand.ts <= spans.r_end]
    kept = cand.join(spans, cond, "left_anti")
    return kept.select("log_id", "service_name", "ts", "line")


def error_bursts(background: DataFrame, gap_seconds: int = 2) -> DataFrame:
    """Sessions of background errors per service: a gap over ``gap_seconds`` starts a new
    one (a gap of exactly ``gap_seconds`` continues it).

    Rows are ordered within ``(service, minute)`` buckets, so a service with most of
    the errors is spread over many tasks.  A bucket's first row looks back to the last
    row of the service's previous non-empty bucket, and rows whose burst began in an
    earlier bucket inherit its start through a per-(service, bucket) summary, which
    has at most one row per minute.
    """
    gap_us = gap_seconds * 1_000_000
    rows = background.withColumn("__b", F.floor(F.unix_seconds("ts") / 60)).withColumn("__t", F.unix_micros("ts"))
    summary = rows.groupBy("service_name", "__b").agg(F.max("__t").alias("__last"))
    sw = Window.partitionBy("service_name").orderBy("__b")
    summary = summary.withColumn("__prev_last", F.lag("__last").over(sw))
    w = Window.partitionBy("service_name", "__b").orderBy("__t", "log_id")
    rows = rows.join(summary.select("service_name", "__b", "__prev_last"), ["service_name", "__b"])
    prev = F.coalesce(F.lag("__t").over(w), F.col("__prev_last"))
    rows = rows.withColumn("__new", prev.isNull() | ((F.col("__t") - prev) > gap_us))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__start_in_bucket", F.max(F.when(F.col("__new"), F.col("__t"))).over(upto))
    starts = rows.groupBy("service_name", "__b").agg(F.max(F.when(F.col("__new"), F.col("__t"))).alias("__bucket_start"))
    carried = starts.withColumn(
        "__carry", F.last("__bucket_start", ignorenulls=True).over(sw.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.join(carried.select("service_name", "__b", "__carry"), ["service_name", "__b"])
    rows = rows.withColumn("__event", F.coalesce("__start_in_bucket", "__carry"))
    s = rows.groupBy("service_name", "__event").agg(
        F.min("ts").alias("event_start"), F.max("ts").alias("event_end"), F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("ts", "log_id", "line"))), lambda x: x["line"]), "\n").alias("text"),
    )
    return s.select("service_name", "event_start", "event_end", "n_lines", "text")


def failure_reasons(entries: DataFrame, per_endpoint: int = 5, window_lines: int = 30,
                    limit_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """A reason for each of the newest non-timeout 5xx requests of every endpoint."""
    fails = entries.filter(F.col("is_request") & (F.col("status") >= 500)).withColumn("timeout", timeout_flag(entries, limit_s))
    fails = fails.filter(~F.col("timeout"))
    w = Window.partitionBy("service_name", "endpoint").orderBy(F.desc("ts"), F.desc("log_id"))
    fails = fails.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= per_endpoint)
    fails = fails.withColumn("note", request_note(F.col("payload")))
    app = entries.filter(~F.col("is_request"))
    trace_err = app.filter(F.col("is_error") & F.col("trace").isNotNull()).groupBy("service_name", "trace").agg(
        F.max(F.struct("ts", "log_id", "line")).alias("te"))
    fails = fails.join(trace_err, ["service_name", "trace"], "left")
    spans = fails.select("service_name", F.col("log_id").alias("r_log_id"), F.col("ts").alias("r_start"),
                         (F.col("ts") + F.make_interval(secs=(F.col("latency_s") + 1.0).cast("decimal(18,6)"))).alias("r_end"))
    spans = spans.withColumn("bucket", F.explode(_buckets(F.col("r_start"), F.col("r_end"))))
    app_b = app.select("service_name", "log_id", "ts", "line").withColumn("bucket", F.floor(F.unix_seconds("ts") / 60))
    near = spans.join(app_b, ["service_name", "bucket"]).filter((F.col("ts") >= F.col("r_start")) & (F.col("ts") <= F.col("r_end")))
    nw = Window.partitionBy("r_log_id").orderBy("ts", "log_id")
    near = near.select("r_log_id", "ts", "log_id", "line").distinct().withColumn("n", F.row_number().over(nw)).filter(F.col("n") <= window_lines)
    texts = near.groupBy("r_log_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "line"))), lambda x: x["line"]), "\n").alias("joined"),
        F.max(has_error_word(F.col("line"))).alias("any_error"))
    fails = fails.join(texts, fails.log_id == texts.r_log_id, "left")
    reason = F.coalesce(
        F.when(F.col("note") != "", F.col("note")),
        F.col("te.line"),
        F.when(F.col("any_error"), headline(F.col("joined"))),
    )
    return fails.select("log_id", "service_name", "endpoint", "ts", "status", reason.alias("reason"))


def endpoint_breakdown(entries: DataFrame, attributed: DataFrame, limit_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    req = entries.filter("is_request")
    agg = req.groupBy("service_name", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 500).alias("errors"),
        F.count_if(timeout_flag(req, limit_s)).alias("timeouts"),
    )
    j = agg.join(attributed.select("service_name", "endpoint", "logged_errors"), ["service_name", "endpoint"], "left")
    logged = F.coalesce("logged_errors", F.lit(0)).cast("long")
    rate = F.round((F.col("errors") - F.col("timeouts") + logged) * 100.0 / F.col("requests"), 1)
    return j.select("service_name", "endpoint", "requests", "errors", "timeouts", logged.alias("logged_errors"), rate.alias("error_rate_pct"))


def endpoint_log_sample(entries: DataFrame, failures: int = 20, total: int = 50, limit_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    req = entries.filter("is_request").withColumn("failed", F.col("status") >= 500)
    keys = ["service_name", "endpoint"]
    w = Window.partitionBy(*keys, "failed").orderBy(F.desc("ts"), F.desc("log_id"))
    ranked = req.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= total)
    n_fail = ranked.filter(F.col("failed") & (F.col("rn") <= failures)).groupBy(*keys).agg(F.count(F.lit(1)).alias("nf"))
    j = ranked.join(n_fail, keys, "left").withColumn("nf", F.coalesce("nf", F.lit(0)))
    kept = j.filter((F.col("failed") & (F.col("rn") <= failures)) | (~F.col("failed") & (F.col("rn") <= total - F.col("nf"))))
    wr = Window.partitionBy(*keys).orderBy(F.desc("ts"), F.desc("log_id"))
    out = kept.withColumn("rank", F.row_number().over(wr))
    return out.select(*keys, F.col("rank").cast("int"), "log_id", "ts", "status",
                      F.when(F.col("failed"), timeout_flag(out, limit_s)).otherwise(F.lit(False)).alias("timeout"), "line")


def log_search(entries_all: DataFrame, as_of, limit: int = 200, errors_only: bool = False) -> DataFrame:
    """Newest entries of every job (its latest execution, last 2 days) and service
    (last 24 h), ranked newest first, at most ``limit`` each (clamped to 1..500)."""
    limit = max(1, min(500, int(limit)))
    a = as_of_ts(as_of)
    e = entries_all
    if errors_only:
        e = e.filter(F.upper("severity").isin("ERROR", "CRITICAL", "ALERT", "EMERGENCY"))
    span_h = F.when(F.col("kind") == "run_job", F.lit(48)).otherwise(F.lit(24))
    e = e.filter((F.col("ts") > a - F.make_interval(hours=span_h)) & (F.col("ts") <= a))
    last_exec = e.filter(F.col("kind") == "run_job").groupBy("kind", "service_name").agg(
        F.max_by(F.col("execution"), F.struct("ts", "execution")).alias("__exec"))
    e = e.join(last_exec, ["kind", "service_name"], "left")
    e = e.filter((F.col("kind") != "run_job") | F.col("execution").eqNullSafe(F.col("__exec")))
    w = Window.partitionBy("kind", "service_name").orderBy(F.desc("ts"), F.desc("log_id"))
    ranked = e.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return ranked.select("kind", F.col("service_name").alias("name"), F.col("rank").cast("int"), "log_id", "ts",
                         F.col("severity_d").alias("severity"), "execution", "line")


__all__ = [
    "DEFAULT_TIMEOUT_S", "ERROR_WORDS", "attribute_errors", "background_errors", "distinct_entries", "endpoint_breakdown",
    "endpoint_log_sample", "enrich", "error_bursts", "error_headlines", "failure_reasons", "flag_timeouts", "flatten_logs",
    "in_window", "log_search", "normalize_endpoints", "service_log_signals",
]
