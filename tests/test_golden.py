"""Hand-worked boundary cases of the operators, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tidewatch.functions.common import (
    age_micros,
    classify_age,
    endpoint_template,
    headline,
    parse_event_time,
    parse_measure,
    parse_seconds,
    short_description,
)
from tidewatch.operators import cdc, checks, logs, telemetry

AS_OF = "2026-07-01 00:00:00"
T0 = dt.datetime(2026, 7, 1)


def test_classify_age_boundaries(spark):
    ages = [dt.timedelta(days=-1), dt.timedelta(days=3), dt.timedelta(days=3, seconds=1), dt.timedelta(days=9),
            dt.timedelta(days=9, seconds=1)]
    rows = [(i, T0 - a) for i, a in enumerate(ages)] + [(len(ages), None)]
    df = spark.createDataFrame(rows, "i int, ts timestamp")
    out = df.select("i", classify_age(age_micros(AS_OF, F.col("ts")), 0.1428, 3)["freshness"].alias("f")).orderBy("i")
    assert [r.f for r in out.collect()] == ["fresh", "fresh", "stale", "stale", "dead", "dead"]


def test_parse_event_time_forms(spark):
    texts = ["2026-03-04", " 2026-03-04 05:06:07 ", "04/03/2026", "1767225600", "2026-02-30", "N/A", "", None, "3/4/2026",
             "12345678"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_event_time(F.col("s")).alias("t")).collect()]
    assert got[:4] == [dt.datetime(2026, 3, 4), dt.datetime(2026, 3, 4, 5, 6, 7), dt.datetime(2026, 3, 4), dt.datetime(2026, 1, 1)]
    assert got[4:] == [None] * 6


def test_parse_measure_and_seconds(spark):
    df = spark.createDataFrame([("12.50",), (" -3 ",), ("NaN",), ("1,065.58",), ("",), (None,), ("1d",), ("+7.",)], "s string")
    assert [r.v for r in df.select(parse_measure(F.col("s")).alias("v")).collect()] == [12.5, -3.0, None, None, None, None, None, None]
    lat = spark.createDataFrame([("1.5s",), ("",), ("abc",), ("0.25",)], "s string")
    assert [r.v for r in lat.select(parse_seconds(F.col("s")).alias("v")).collect()] == [1.5, 0.0, 0.0, 0.25]


def test_endpoint_templates(spark):
    urls = ["/runs/123/log", "/v2/a1", "https://h.example.test/x/0f8fad5b-d9cb-469f-a165-70867728950e?q=1#f",
            "https://h.example.test", "/t/abcdefghij0123456789"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.e for r in df.select(endpoint_template(F.col("u")).alias("e")).collect()]
    assert got == ["/runs/{id}/log", "/v2/a1", "/x/{id}", "/", "/t/{id}"]


def test_timeouts(spark):
    # Made-up request logs for the test.
    rows = [(1, 504, "1s"), (2, 500, "295s"), (3, 500, "294s"), (4, 200, "300s")]
    df = spark.createDataFrame(
        [(i, "INFO", "{}", {"method": "GET", "url": "/a", "status": s, "latency": lat}) for i, s, lat in rows],
        "log_id bigint, severity string, payload string, http_request struct<method:string,url:string,status:int,latency:string>")
    e = logs.enrich(df)
    got = {r.log_id: r.t for r in e.select("log_id", logs.timeout_flag(e).alias("t")).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False}


def test_headline_and_short(spark):
    # Made-up error text for the test.
    text = "prisma:error\n  Invalid value for argument id. Expected Int.  \ntrailing"
    df = spark.createDataFrame([(text,), ("",), ("one. two",)], "t string")
    got = df.select(headline(F.col("t")).alias("h")).select("h", short_description(F.col("h")).alias("s")).collect()
    assert got[0].h == "Invalid value for argument id. Expected Int."
    assert got[0].s == "Invalid value for argument id."
    assert got[1].h == ""
    assert got[2].s == "one."


def test_dedup_count_and_sum(spark):
    rows = [(1, 1, 0, "10"), (1, 2, 0, "15"), (2, 1, 0, "7"), (2, 2, 1, "7"), (3, 1, 1, "3"), (3, 2, 0, "4")]
    df = spark.createDataFrame(rows, "k bigint, _peerdb_version bigint, _peerdb_is_deleted int, amount string")
    spec = cdc.CdcSpec(keys=("k",))
    counts = {r.spec: r.row_count for r in cdc.dedup_count(df, spec).collect()}
    assert counts == {"full": 2, "key_only": 3, "none": 4}
    sums = {r.spec: r.total for r in cdc.dedup_sum(df, spec, parse_measure(F.col("amount"))).collect()}
    assert sums == {"full": 19.0, "none": 36.0}


def test_equal_versions_delete_wins(spark):
    rows = [(1, 5, 0), (1, 5, 1), (2, 5, 0), (2, 5, 0), (3, 4, 1), (3, 6, 0)]
    df = spark.createDataFrame(rows, "k bigint, _peerdb_version bigint, _peerdb_is_deleted int")
    cur = cdc.current_rows(df, cdc.CdcSpec(keys=("k",)), columns=[])
    assert sorted((r.k, r._peerdb_version) for r in cur.collect()) == [(2, 5), (3, 6)]


def test_infer_cadence(spark):
    base = dt.date(2026, 1, 1)
    rows = []
    for value, gaps in [("a", [7, 7, 7]), ("b", [1, 1, 1]), ("c", [58, 58, 58]), ("d", [7, 7])]:
        day = base
        rows.append((value, dt.datetime.combine(day, dt.time())))
        for g in gaps:
            day = day + dt.timedelta(days=g)
            rows.append((value, dt.datetime.combine(day, dt.time())))
    from tidewatch.operators.profile import infer_cadence

    df = spark.createDataFrame(rows, "v string, ts timestamp")
    out = infer_cadence(df, F.col("ts"), {"v": F.col("v")}, "2026-07-01 00:00:00", lookback_days=400)
    assert {r.value: r.cadence_weeks for r in out.collect()} == {"a": 1.0, "b": 0.143, "c": 8.0}


def test_volume_bands(spark):
    df = spark.createDataFrame([(1000, c) for c in [1200, 951, 950, 701, 700]] + [(0, 5), (None, 5)], "p bigint, c bigint")
    _, status = checks.volume_verdict(F.col("p"), F.col("c"))
    assert [r.s for r in df.select(status.alias("s")).collect()] == ["ok", "ok", "warn", "warn", "fail", "ok", "ok"]


def test_coverage_bands(spark):
    state_rows, observed_rows = [], []
    for var, expected, missing in [("a", 10, 4), ("b", 10, 5), ("c", 4, 2), ("d", 4, 3)]:
        for i in range(expected):
            state_rows.append(("t", var, f"v{i}", "active"))
            if i >= missing:
                observed_rows.append(("t", var, f"v{i}"))
    state = spark.createDataFrame(state_rows, "table_name string, variable string, value string, lifecycle string")
    observed = spark.createDataFrame(observed_rows, "table_name string, variable string, value string")
    got = {r.variable: r.status for r in checks.segment_coverage(state, observed).collect()}
    assert got == {"a": "warn", "b": "fail", "c": "warn", "d": "fail"}


def _judge(spark, last_seen_days, cadence=1 / 7):
    seen = spark.createDataFrame(
        [("v", k, (T0 - dt.timedelta(days=d)) if d is not None else None) for k, d in last_seen_days.items()],
        "variable string, value_key string, last_seen timestamp").filter(F.col("last_seen").isNotNull())
    state = spark.createDataFrame(
        [("v", k, T0, "active", cadence) for k in last_seen_days],
        "variable string, value_key string, state_last_seen timestamp, lifecycle string, expected_cadence_weeks double")
    return checks.judge_segment_values(seen, state, AS_OF)


def test_judge_segment_values_batch_rule(spark):
    judged = _judge(spark, {"a": 1, "b": 20, "c": 20, "d": 20, "e": 5, "f": 60, "g": 400})
    got = {r.value_key: r.verdict for r in judged.collect()}
    assert got == {"a": "fresh", "b": "in_batch", "c": "in_batch", "d": "in_batch", "e": "stale", "f": "dead", "g": "inactive"}
    fresh = {r.variable: (r.judged, r.late, r.status) for r in checks.segment_freshness(judged).collect()}
    assert fresh["v"][0:2] == (6, 2) and fresh["v"][2] == "fail"


def test_judge_segment_values_stopped_table(spark):
    judged = _judge(spark, {"a": 60, "b": 60, "c": 60})
    assert all(r.stopped for r in judged.collect())
    assert checks.segment_freshness(judged).collect()[0].status == "ok"


def test_reconcile_and_promotion(spark):
    df = spark.createDataFrame([(500.0, 1000.0, "observe"), (500.0, 1000.0, "active")], "a double, b double, mode string")
    diff, status = checks.reconcile_pair(F.col("a"), F.col("b"), F.lit("a≈b"), F.lit(5.0), F.col("mode"))
    got = df.select(diff.alias("d"), status.alias("s")).collect()
    assert [(r.d, r.s) for r in got] == [(50.0, "warn"), (50.0, "fail")]
    statuses = ["ok", "ok", "warn", "ok", "ok", "ok", "fail"]
    hist = spark.createDataFrame([("r1", T0 + dt.timedelta(hours=i), "reconciliation", s) for i, s in enumerate(statuses)],
                                 "rule_id string, run_ts timestamp, check_type string, status string")
    row = checks.promote_rules(hist).collect()[0]
    assert (row.runs, row.stable_runs, row.status, row.promoted_at) == (7, 3, "active", T0 + dt.timedelta(hours=5))


def test_error_bursts_gap(spark):
    rows = [(i, "svc", T0 + dt.timedelta(seconds=s), f"line {s}") for i, s in enumerate([0, 2, 4, 7])]
    df = spark.createDataFrame(rows, "log_id bigint, service_name string, ts timestamp, line string")
    got = sorted((r.event_start, r.n_lines, r.text) for r in logs.error_bursts(df).collect())
    assert got == [(T0, 3, "line 0\nline 2\nline 4"), (T0 + dt.timedelta(seconds=7), 1, "line 7")]


def test_missed_schedule_in_zone(spark):
    df = spark.createDataFrame([("0 6 * * *", "Asia/Kolkata", dt.datetime(2026, 1, 29, 0, 35))],
                               "schedule string, time_zone string, last_run_at timestamp")
    df = df.withColumn("c", telemetry.parse_cron(F.col("schedule")))
    due = telemetry.next_cron_time(df, "last_run_at", "c", "time_zone").collect()[0].next_due
    assert due == dt.datetime(2026, 1, 30, 0, 30)


def test_cron_parsing(spark):
    df = spark.createDataFrame([("*/15 0-6/2 1,15 * 1-5",), ("61 * * * *",), ("* * *",), ("0 0 * * 7",)], "s string")
    got = df.select(telemetry.parse_cron(F.col("s")).alias("c")).collect()
    assert got[0].c.valid and sorted(got[0].c.minute) == [0, 15, 30, 45] and sorted(got[0].c.hour) == [0, 2, 4, 6]
    assert not got[1].c.valid and not got[2].c.valid
    assert got[3].c.valid and got[3].c.dow == [0]


def test_approx_cardinality_within_tolerance(spark, data_dir):
    import os

    from tidewatch.operators.profile import approx_cardinality

    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "sales_cdc.parquet"))
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).collect()[0].asDict()
    got = {r.column_name: r.approx_distinct for r in approx_cardinality(df).collect()}
    for col, n in exact.items():
        if n < 100:
            assert got[col] == n, col
        else:
            assert abs(got[col] - n) <= 0.05 * n, (col, got[col], n)


def test_error_bursts_across_minute_buckets(spark):
    base = dt.datetime(2026, 6, 30, 10, 0, 58)
    offsets = [0, 1.5, 3.5, 5.5, 9, 10, 70, 71.9, 200]
    rows = [(i, "svc", base + dt.timedelta(seconds=s), f"l{i}") for i, s in enumerate(offsets)]
    rows += [(100 + i, "other", base + dt.timedelta(seconds=s), f"o{i}") for i, s in enumerate([0, 2, 4.5])]
    df = spark.createDataFrame(rows, "log_id bigint, service_name string, ts timestamp, line string")
    got = sorted((r.service_name, r.event_start, r.n_lines) for r in logs.error_bursts(df).collect())
    b = base
    assert got == [
        ("other", b, 2), ("other", b + dt.timedelta(seconds=4.5), 1),
        ("svc", b, 4), ("svc", b + dt.timedelta(seconds=9), 2), ("svc", b + dt.timedelta(seconds=70), 2),
        ("svc", b + dt.timedelta(seconds=200), 1),
    ]
