"""Composed operators against hand-worked cases and brute-force versions, on rows built here."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import catalog, checks, costs, logs, telemetry
from tidewatch.plans.alerts import merge_by_key

AS_OF = "2026-07-01 00:00:00"
T0 = dt.datetime(2026, 7, 1)
CATALOG_SCHEMA = ("database_name string, table_name string, concept string, scope string, source_type string, "
                  "authority_confidence double, conflict_type string")


def test_elect_authority_prefers_mart_like_names(spark):
    rows = [("d", "sales", "c", None, "erp", 0.9, None), ("d", "sales_bi", "c", None, "erp", 0.9, None),
            ("d", "zeta", "c", None, "erp", 0.8, "unresolved_dedup"), ("e", "lonely", "k", "s", "erp", 0.0, None)]
    got = {r.table_name: (r.authoritative, r.use_instead, r.conflict_type)
           for r in catalog.elect_authority(spark.createDataFrame(rows, CATALOG_SCHEMA)).collect()}
    assert got == {"sales_bi": (True, None, None), "sales": (False, "d.sales_bi", None),
                   "zeta": (False, "d.sales_bi", "unresolved_dedup"), "lonely": (False, None, "dangling_pointer")}


def _annotation(concept="c", source="erp", dedup=False, conf=0.9, cadence=1.0):
    import json

    body = {"description": {"what_it_is": "x", "purpose": "y"}, "summary": "s", "grain": "g", "concept": concept,
            "source_type": source, "scope": None, "variables": [], "monitor_frequency_weeks": 1,
            "expected_cadence_weeks": cadence, "requires_dedup": dedup, "dedup_method": "argMax", "dedup_key": [],
            "authority_confidence": conf, "is_static": False}
    return json.dumps(body)


def test_annotation_agreement_and_repairs(spark):
    # Made-up model annotations for the test, some deliberately broken.
    rows = [
        ("d", "t1", "maker", "p", T0, _annotation(source="erp")),
        ("d", "t1", "checker", "p", T0, "```json\n" + _annotation(source="finance") + "\n```"),
        ("d", "t2", "maker", "p", T0, _annotation(dedup=True, conf=0.95)),
        ("d", "t2", "checker", "p", T0, _annotation(dedup=False)),
        ("d", "t3", "maker", "p", T0, _annotation(conf=0.5)),
        ("d", "t4", "maker", "p", T0, _annotation()[:40]),
        ("d", "t5", "maker", "p", T0, _annotation(cadence=9.0).replace('"is_static": false}', '"is_static": false,}')),
    ]
    ann = spark.createDataFrame(rows, "database_name string, table_name string, annotator string, provider string, "
                                      "annotated_at timestamp, payload string")
    parsed = catalog.parse_annotations(ann)
    errors = {(r.table_name, r.annotator): r.errors for r in parsed.collect()}
    assert errors[("t1", "checker")] == []
    assert errors[("t4", "maker")] == ["unparseable"]
    assert errors[("t5", "maker")] == ["range:expected_cadence_weeks"]
    got = {r.table_name: (r.agreed, r.needs_review, r.reason) for r in catalog.annotation_agreement(parsed).collect()}
    assert got == {"t1": (True, False, None), "t2": (False, True, "checker disagrees"), "t3": (True, True, "low confidence")}


def test_cross_source_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    tables = [f"t{i:02d}" for i in range(40)]
    entries = [("db", t, rnd.choice(["a", "b", "c"]), None, "erp", 0.5, None) for t in tables]
    measures = [("db", t, m) for t in tables for m in ["net_sales", "amount", "qty", "gross_sales"] if rnd.random() < 0.4]
    cat = spark.createDataFrame(entries, CATALOG_SCHEMA)
    meas = spark.createDataFrame(measures, "database_name string, table_name string, measure string")
    got = sorted((r.concept, r.a_table, r.b_table, r.measure) for r in catalog.cross_source_rules(cat, meas, max_pairs=20).collect())
    by_table = {}
    for _, t, m in measures:
        by_table.setdefault(t, set()).add(m)
    concept = {t: c for _, t, c, *_ in entries}
    prefer = ["net_sales", "gross_sales", "sales", "amount"]
    want = []
    for c in sorted(set(concept.values())):
        pairs = []
        for a, b in itertools.combinations(sorted(t for t in tables if concept[t] == c), 2):
            shared = by_table.get(a, set()) & by_table.get(b, set())
            if shared:
                best = next((m for m in prefer if m in shared), min(shared))
                pairs.append((c, f"db.{a}", f"db.{b}", best))
        want += sorted(pairs)[:20]
    assert got == sorted(want)


def _brute_next_due(cron_fields, tz, after):
    import zoneinfo

    minute, hour, dom, month, dow = cron_fields
    t = (after.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)).replace(tzinfo=dt.timezone.utc)
    z = zoneinfo.ZoneInfo(tz)
    for _ in range(60 * 24 * 400):
        local = t.astimezone(z)
        cron_dow = (local.weekday() + 1) % 7
        dom_ok, dow_ok = local.day in dom[0], cron_dow in dow[0]
        day_ok = (dom_ok and dow_ok) if (dom[1] or dow[1]) else (dom_ok or dow_ok)
        if dom[1] and not dow[1]:
            day_ok = dow_ok
        if dow[1] and not dom[1]:
            day_ok = dom_ok
        if dom[1] and dow[1]:
            day_ok = True
        if local.minute in minute and local.hour in hour and local.month in month and day_ok:
            return t.replace(tzinfo=None)
        t += dt.timedelta(minutes=1)
    return None


def test_next_cron_time_finds_rare_days(spark):
    rows = [("0 0 29 2 *", dt.datetime(2096, 3, 1), dt.datetime(2104, 2, 29)), ("5 4 31 12 *", dt.datetime(2026, 12, 31, 4, 5), dt.datetime(2027, 12, 31, 4, 5)),
            ("0 0 31 2 *", dt.datetime(2026, 1, 1), None)]
    df = spark.createDataFrame(rows, "schedule string, after timestamp, want timestamp").withColumn("zone", F.lit(None).cast("string"))
    found = telemetry.next_cron_time(df.withColumn("c", telemetry.parse_cron(F.col("schedule"))), "after", "c", "zone")
    assert all(r.next_due == r.want for r in found.collect())


def test_next_cron_time_matches_minute_by_minute_search(spark):
    cases = [("*/20 3 * * *", "UTC"), ("0 6 * * 1-5", "Asia/Kolkata"), ("30 2 1,15 * 0", "America/New_York"),
             ("0 0 1 * *", "UTC"), ("15 */6 * 2 *", "Europe/Berlin"),
             ("30 1 * * *", "America/New_York"), ("*/20 * * * *", "America/New_York")]
    afters = [dt.datetime(2026, 1, 29, 0, 35), dt.datetime(2026, 3, 8, 6, 59, 30), dt.datetime(2026, 10, 25, 0, 0),
              # before, within and between both passes of the hour that New York repeats
              dt.datetime(2026, 11, 1, 4, 50), dt.datetime(2026, 11, 1, 5, 45), dt.datetime(2026, 11, 1, 6, 10), dt.datetime(2026, 11, 1, 6, 45)]
    rows = [(s, z, a) for s, z in cases for a in afters]
    df = spark.createDataFrame(rows, "schedule string, time_zone string, after timestamp")
    df = df.withColumn("c", telemetry.parse_cron(F.col("schedule")))
    got = {(r.schedule, r.time_zone, r.after): r.next_due for r in telemetry.next_cron_time(df, "after", "c", "time_zone").collect()}

    def expand(text, lo, hi):
        out = set()
        for item in text.split(","):
            base, _, step = item.partition("/")
            a, b = (lo, hi) if base == "*" else (int(base.split("-")[0]), int(base.split("-")[-1]) if "-" in base else (hi if step else int(base)))
            out |= set(range(a, b + 1, int(step or 1)))
        return out

    for s, z, a in rows:
        f = s.split()
        fields = (expand(f[0], 0, 59), expand(f[1], 0, 23), (expand(f[2], 1, 31), f[2].startswith("*")),
                  expand(f[3], 1, 12), ({d % 7 for d in expand(f[4], 0, 7)}, f[4].startswith("*")))
        assert got[(s, z, a)] == _brute_next_due(fields, z, a), (s, z, a)


def test_adaptive_freshness_bands(spark):
    stats = spark.createDataFrame([(f"t{i}", T0 - dt.timedelta(days=5), 10, d) for i, d in enumerate([1, 2, 9, 10])]
                                  + [("t9", None, 0, 0)], "table_name string, last_write_at timestamp, row_count bigint, active_days int")
    got = {r.table_name: r.freshness_status for r in checks.adaptive_freshness(stats, AS_OF).collect()}
    assert got == {"t0": "dead", "t1": "fresh", "t2": "fresh", "t3": "dead", "t9": "dead"}


def test_table_freshness_bands(spark):
    stats = spark.createDataFrame([(f"t{d}", T0, T0 - dt.timedelta(days=d)) for d in [5, 60, 366]],
                                  "table_name string, sync_last timestamp, data_last timestamp")
    got = {r.table_name: (r.status, r.data_status) for r in checks.table_freshness(stats, AS_OF, tolerance_weeks=1 / 7).collect()}
    assert got == {"t5": ("warn", "stale"), "t60": ("fail", "dead"), "t366": ("ok", "inactive")}


def test_budget_projection_as_coded_and_month_to_date(spark):
    daily = spark.createDataFrame([("s", "r", dt.date(2026, 6, d), 10.0) for d in range(1, 11)],
                                  "source string, resource string, day date, cost_usd double")
    budgets = spark.createDataFrame([("s", "*", 300.0)], "source string, resource string, budget_usd double")
    row = costs.budget_projection(daily, budgets).filter(F.col("day") == dt.date(2026, 6, 10)).collect()[0]
    assert (row.pct_as_coded, row.pct_mtd, row.mtd_cost) == (10.0, 100.0, 100.0)


def test_job_status_stuck_versus_running(spark):
    runs = spark.createDataFrame(
        [("a", "a-1", T0 - dt.timedelta(minutes=20), None, None, 0, 0), ("b", "b-1", T0 - dt.timedelta(minutes=20), None, None, 0, 0)],
        "job_name string, execution string, create_time timestamp, start_time timestamp, completion_time timestamp, "
        "failed_count int, cancelled_count int")
    base = spark.createDataFrame([("b", 1, 600000.0)], "job_name string, runs int, p95_ms double")
    got = {r.job_name: r.job_status for r in telemetry.job_status(runs, base, AS_OF).collect()}
    assert got == {"a": "stuck", "b": "running"}


def _requests(spark, rows):
    # Made-up request logs for the test.
    data = [(i, T0 - dt.timedelta(minutes=i), "run_service", "svc", None, sev, tr, "{}",
             {"method": "GET", "url": url, "status": st, "latency": lat} if url else None)
            for i, (url, st, lat, sev, tr) in enumerate(rows)]
    return spark.createDataFrame(data, "log_id bigint, ts timestamp, kind string, service_name string, execution string, "
                                       "severity string, trace string, payload string, "
                                       "http_request struct<method:string,url:string,status:int,latency:string>")


def test_bad_endpoint_threshold(spark):
    rows = ([("/a", 500, "0.1s", "ERROR", None)] * 2 + [("/b", 500, "0.1s", "ERROR", None)] * 2 + [("/b", 200, "0.1s", "INFO", None)] * 2
            + [("/c", 500, "0.1s", "ERROR", None)] * 2 + [("/c", 200, "0.1s", "INFO", None)] * 3)
    sig = logs.service_log_signals(_requests(spark, rows)).collect()
    bad = [b.path for r in sig for b in r.bad_endpoints]
    assert bad == ["/b"]


def test_endpoint_error_rate(spark):
    rows = ([("/e", 200, "0.1s", "INFO", f"t{i}") for i in range(7)] + [("/e", 500, "0.1s", "ERROR", "x1"), ("/e", 502, "0.1s", "ERROR", "x2"),
             ("/e", 504, "0.1s", "ERROR", "x3")] + [(None, None, None, "ERROR", "t0")])
    e = logs.enrich(_requests(spark, rows))
    row = logs.endpoint_breakdown(e, logs.attribute_errors(e)).collect()[0]
    assert (row.requests, row.errors, row.timeouts, row.logged_errors, row.error_rate_pct) == (10, 3, 1, 1, 30.0)


def test_merge_by_key_overwrites_with_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, 10.0), ("b", 1, 20.0)], "s string, h int, v double")
    source = spark.createDataFrame([("b", 1, None), ("c", 1, 30.0)], "s string, h int, v double")
    once = merge_by_key(target, source, ["s", "h"])
    twice = merge_by_key(once, source, ["s", "h"])
    want = [("a", 1, 10.0), ("b", 1, None), ("c", 1, 30.0)]
    assert sorted(tuple(r) for r in once.collect()) == sorted(want, key=str)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(want, key=str)


def test_history_append_is_idempotent_with_null_columns(spark, tmp_path):
    from tidewatch.sources.sinks import append_history

    path = str(tmp_path / "history")
    old = spark.createDataFrame([(T0 - dt.timedelta(days=1), "db", "t", "", "volume", "ok", "{}", None)],
                                "run_ts timestamp, database_name string, table_name string, variable string, check_type string, "
                                "status string, observed string, rule_id string").withColumn("run_date", F.to_date("run_ts"))
    old.write.partitionBy("run_date").parquet(path)
    batch = spark.createDataFrame([("db", "t", "", "volume", "warn", "{}", None), ("db", "t", "", "reconciliation", "ok", None, "r1")],
                                  "database_name string, table_name string, variable string, check_type string, status string, "
                                  "observed string, rule_id string")
    append_history(spark, path, batch, AS_OF)
    append_history(spark, path, batch, AS_OF)
    got = {str(r.run_date): r.n for r in spark.read.parquet(path).groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"2026-06-30": 1, "2026-07-01": 2}


def test_vendor_feed_needs_a_list(spark):
    # made-up answers of a vendor's incident feed
    bodies = ["[]", ' [{"severity": "high"}]', '{"error": "quota"}', "", "<html>"]
    rows = [("v", "incident_feed", T0 + dt.timedelta(hours=i), 200, body) for i, body in enumerate(bodies)]
    got = telemetry.provider_status(spark.createDataFrame(rows, "provider string, format string, fetched_at timestamp, http_status int, body string"))
    assert [r.overall_status for r in got.orderBy("polled_at").collect()][2:] == ["unknown"] * 3


def test_request_note_of_objects_and_text(spark):
    payloads = ['{"message": " m "}', '{"message": "", "msg": "g"}', '{"code": 5}', " plain ", None, "[1]"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    notes = df.select("i", logs.request_note(F.col("payload")).alias("n")).orderBy("i").collect()
    assert [r.n for r in notes] == ["m", "g", "", "plain", "", "[1]"]


def test_cardinality_is_exact_for_few_values_and_close_for_many(spark):
    from tidewatch.operators.profile import approx_cardinality

    df = spark.range(50_000).select(F.col("id").alias("many"), (F.col("id") % 99).cast("string").alias("few"),
                                    F.when(F.col("id") % 2 == 0, "").otherwise("x").alias("blank"), F.lit(None).cast("int").alias("none"))
    got = {r.column_name: r.approx_distinct for r in approx_cardinality(df).collect()}
    assert (got["few"], got["blank"], got["none"]) == (99, 2, 0)
    assert abs(got["many"] - 50_000) < 2_500


def test_day_window_reaches_the_scan(spark, sf001):
    from tidewatch.plans import telemetry as jobs

    plan = jobs.endpoint_breakdown(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(ts" in plan and "LessThanOrEqual(ts" in plan


def test_schema_changes_between_successive_listings(spark):
    listed = {1: [("t", "a", "int"), ("t", "b", "int"), ("t", "b", "text"), ("gone", "x", "int"), ("back", "x", "int")],
              2: [("t", "a", "long"), ("t", "a", "long"), ("t", "b", "text"), ("t", "b", "int"), ("t", "A", "int")],
              3: [("t", "a", "long"), ("new", "x", "int"), ("back", "y", "int")]}
    at = lambda day: dt.datetime(2026, 1, day)
    rows = [(at(day), "d", *column) for day, columns in listed.items() for column in columns]
    listing = spark.createDataFrame(rows, "snapshot_at timestamp, database_name string, table_name string, name string, type string")
    assert sorted(tuple(r) for r in catalog.schema_changes(listing).drop("database_name").collect()) == sorted([
        (at(2), "t", "a", "retyped", "int", "long"), (at(2), "t", "A", "added", None, "int"),
        (at(3), "t", "A", "removed", "int", None), (at(3), "t", "b", "removed", "int, text", None)])


def test_partial_feed_loss_counts_what_was_known(spark):
    ago = lambda days: T0 - dt.timedelta(days=days)
    rows = [(" Web ", ago(3), ago(3))] * 2 + [("web", ago(7), ago(6.9))]  # the last counts in week 0, from its first moment on
    rows += [("web", ago(10 + 7 * week), ago(10 + 7 * week)) for week in range(4) for _ in range(4)]
    rows += [("web", ago(10), ago(1))] * 9  # late: not known when their week ended
    rows += [("  ", ago(day), ago(day)) for day in range(1, 35)] + [(None, ago(10), ago(10)), ("rare", ago(10), ago(10))]
    sales = spark.createDataFrame(rows, "platform string, at timestamp, _peerdb_synced_at timestamp")
    got = [tuple(r) for r in checks.partial_feed_loss(sales, ["platform"], F.col("at"), AS_OF).collect()]
    assert got == [("platform", "web", 3, 4.0, 25.0, "warn")]
