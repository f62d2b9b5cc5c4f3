"""Runs that keep tables between them: stored tables, registry, catalog edits, host health and target checks."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidewatch.operators import catalog as cat
from tidewatch.operators import catalog_edits, hosts, registry
from tidewatch.operators.targets import check_targets
from tidewatch.plans import catalog, runs
from tidewatch.sources.stored import StoredTables

AS_OF = "2026-07-01 00:00:00"
EARLIER = "2026-06-30 00:00:00"
T0 = dt.datetime(2026, 7, 1)


def files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_upsert_touches_only_changed_partitions(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path))
    rows = lambda data: spark.createDataFrame(data, "day date, name string, tags array<string>, value int")
    d1, d2, d3 = (dt.date(2026, 1, n) for n in (1, 2, 3))
    first = rows([(d1, "a", ["x"], 1), (d1, "b", None, 2), (d2, "a", [], None)])
    tables.upsert("t", first, ["day", "name"], "day")
    before = files(tables.path("t"))
    tables.upsert("t", first, ["day", "name"], "day")
    assert files(tables.path("t")) == before
    tables.upsert("t", rows([(d2, "a", [], 5), (d3, "c", [], 6), (d1, "a", ["x"], 1)]), ["day", "name"], "day")
    after = files(tables.path("t"))
    assert {p for p in before if "day=2026-01-01" in p} <= {p for p, at in after.items() if before.get(p) == at}
    assert sorted(map(tuple, tables.read("t", first.schema).collect())) == [
        (d1, "a", ["x"], 1), (d1, "b", None, 2), (d2, "a", [], 5), (d3, "c", [], 6)]
    assert not files(tables.path("_staged"))
    tables.upsert("t", rows([]), ["day", "name"], "day")
    assert files(tables.path("t")) == after


def test_host_takes_name_and_state_of_an_older_listing_row(spark):
    at = lambda hours, minutes=0: T0 + dt.timedelta(hours=hours, minutes=minutes)
    listing = spark.createDataFrame([
        ("i-1", at(0, 5), " web ", "running"), ("i-1", at(30), None, "stopped"), ("i-2", at(3), "web", "running"), ("i-2", at(3), "web", "running"),
    ], "instance_id string, polled_at timestamp, name_tag string, state string")
    point = lambda series, ts, metric, value: ("h", series, metric, ts, value)
    points = spark.createDataFrame([
        point("i-1", at(20), "cpu_utilization", 10.0), point("i-1", at(20), "cpu_utilization", 10.0), point("i-1", at(20, 1), "cpu_utilization", 13.0),
        point("i-2", at(2, 59), "disk_utilization", 1.0), point("i-2", at(4), "request_count", 9.0), point("i-3", at(1), "memory_utilization", 2.0),
        point("i-3", at(2), "memory_utilization", None),
    ], "service_name string, series string, metric string, ts timestamp, value double")
    health = hosts.host_health(listing, points)
    assert sorted(map(tuple, health.collect()), key=str) == sorted([
        ("i-1", at(0), "web", "running", None, None, None), ("i-1", at(20), "web", "running", 11.5, None, None),
        ("i-1", at(30), "i-1", "stopped", None, None, None), ("i-2", at(2), "i-2", None, None, None, 1.0),
        ("i-2", at(3), "web", "running", None, None, None), ("i-3", at(1), "i-3", None, None, 2.0, None)], key=str)
    assert [r.name for r in hosts.running_hosts(health).collect()] == ["web"]


def test_registry_follows_complete_listings(spark):
    stored = spark.createDataFrame([("a", True, "service"), ("off", False, "service"), ("gone", True, "service"), ("s", False, "schedule"),
                                    ("box", True, "host")], registry.REGISTRY_SCHEMA)
    listing = spark.createDataFrame([("a", True, "service"), ("a", True, "service"), ("off", True, "service"), ("new", True, "service"),
                                     ("s", True, "schedule"), ("paused", False, "schedule")], registry.REGISTRY_SCHEMA)
    state = lambda complete: {r.name: (r.active, r.added) for r in registry.synced_registry(stored, listing, complete).collect()}
    expected = {"a": (True, False), "off": (False, False), "gone": (False, False), "s": (True, False), "box": (True, False),
                "new": (True, True), "paused": (False, True)}
    assert state(True) == expected
    assert state(False) == expected | {"gone": (True, False)}
    unknown = registry.unknown_entries(stored, spark.createDataFrame([("box",), ("fresh",)], "name string"), "host")
    assert [tuple(r) for r in unknown.collect()] == [("fresh", False, "host")]


ENTRY = "database_name string, table_name string, review_status string, conflict_type string, is_static boolean, event_date_column string, structure_hash string, pinned boolean"


def test_edits_pin_entries_against_later_merges(spark):
    at = lambda day: dt.datetime(2026, 6, day)
    entries = spark.createDataFrame([("d", name, "needs_review", "unresolved_dedup", False, None, "v1", False) for name in "abcde"], ENTRY)
    # Edits made up for the test, some invalid.
    made = spark.createDataFrame([
        ("d", "a", at(1), "confirm", None), ("d", "a", at(1), "confirm", None),
        ("d", "b", at(1), "static", "true"), ("d", "b", at(2), "static", "false"), ("d", "b", at(3), "static", "maybe"),
        ("d", "c", at(2), "static", None), ("d", "c", at(2), "event_date", "x"), ("d", "c", at(2), "event_date", "y"),
        ("d", "d", at(2), "event_date", None), ("d", "d", at(2), "rename", "z"), ("D", "d", at(2), "confirm", None), ("d", "nowhere", at(2), "confirm", None),
        ("d", "e", dt.datetime(2026, 7, 2), "confirm", None),
    ], "database_name string, table_name string, edited_at timestamp, action string, value string")
    edited = catalog_edits.apply_edits(entries, made, AS_OF)
    got = {r.table_name: tuple(r)[2:] for r in edited.collect()}
    review = ("needs_review", "unresolved_dedup")
    assert got == {"a": ("confirmed", None, False, None, "v1", True), "b": (*review, False, None, "v1", True), "c": (*review, True, "y", "v1", True),
                   "d": (*review, False, None, "v1", False), "e": (*review, False, None, "v1", False)}

    new = spark.createDataFrame([("d", "a", "auto", None, True, None, "v2", False), ("d", "d", "auto", None, True, None, "v2", False),
                                 ("d", "f", "auto", None, True, None, "v2", False)], ENTRY)
    merged = {r.table_name: tuple(r)[2:] for r in catalog_edits.merge_entries(edited, new).collect()}
    assert merged == got | {"a": ("confirmed", None, False, None, "v2", True), "d": ("auto", None, True, None, "v2", False),
                            "f": ("auto", None, True, None, "v2", False)}


def test_any_described_table_is_checked(spark):
    ago = lambda days: T0 - dt.timedelta(days=days)
    changes = spark.createDataFrame([
        (1, "a.b", 1, 0, ago(40), "2026-06-30"), (1, "a.b", 2, 1, ago(9), "2027-01-01"), (2, "x", 1, 0, ago(4), "21/06/2026"), (2, "x", 1, 0, ago(4), "21/06/2026"),
        (3, None, 5, 0, ago(5), "no date"), (4, "y", 3, 0, ago(5), None), (4, "y", 3, 1, ago(5), None),
    ], "id int, `odd.name` string, _peerdb_version bigint, _peerdb_is_deleted tinyint, _peerdb_synced_at timestamp, sold string")
    plain = spark.createDataFrame([(1, ago(1)), (1, ago(2)), (2, ago(2))], "id int, written timestamp")
    known = {("m", "changes"): changes, ("m", "plain"): plain}

    def target(database, table, keys=(), event_date=None, cadence=None, frequency=1, static=False, written=None):
        return Row(database_name=database, table_name=table, key_columns=list(keys), event_date_column=event_date, expected_cadence_weeks=cadence,
                   monitor_frequency_weeks=frequency, is_static=static, freshness_column=written)

    def checked(*targets):
        rows = check_targets(spark, targets, lambda database, table: known[database, table], AS_OF).collect()
        return [tuple(r)[2:] for r in rows]

    assert checked(
        target("m", "changes", ["id", "odd.name"], "sold"),  # data 10 days old at 7 allowed
        target("m", "changes", (), "sold", cadence=2.0),
        target("m", "plain", ["id"], written="written"),
        target("m", "plain", static=True, written="written"),
        target("m", "absent"), target("m", "plain"), target("m", "changes", ["ID", "sold"]),
    ) == [
        (2, ago(4), dt.datetime(2026, 6, 30), "ok", None),
        (5, ago(4), dt.datetime(2026, 6, 30), "ok", None),
        (2, ago(1), None, "ok", None),
        (3, ago(1), None, "ok", None),
        (None, None, None, "warn", "missing table"),
        (None, None, None, "warn", "missing column: _peerdb_synced_at"),
        (None, None, None, "warn", "missing column: ID"),
    ]
    assert checked(target("m", "changes", ["id"], cadence=0.1))[0][3] == "warn"
    assert checked() == []


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("run, table", [
    (runs.freshness_collection_run, "freshness_history"), (runs.adaptive_freshness, "freshness_history"), (runs.cost_collection_run, "daily_costs"),
    (runs.host_collection_run, "host_health"), (runs.anomaly_detection_run, "alerts"), (runs.registry_sync, "registry"), (runs.merge_catalog, "catalog"),
    (runs.target_check_run, "check_history"), (runs.telemetry_collection_run, "service_health"), (runs.acknowledge_alerts, "acknowledgements"),
    (runs.alert_delivery_run, "deliveries"), (runs.apply_catalog_edits, "catalog")])
def test_runs_accumulate_and_repeat_without_effect(spark, sf001, tmp_path, run, table):
    store = str(tmp_path)
    run(spark, sf001, EARLIER, store=store).collect()
    first = spark.read.parquet(f"{store}/{table}").count()
    latest = run(spark, sf001, AS_OF, store=store).collect()
    stored = spark.read.parquet(f"{store}/{table}")
    assert stored.count() >= first > 0
    if table in ("freshness_history", "alerts", "check_history", "deliveries"):
        assert stored.count() > first
    before = files(f"{store}/{table}")
    again = run(spark, sf001, AS_OF, store=store).collect()
    if run is not runs.registry_sync:  # which marks the entries that it added
        assert sorted(map(str, again)) == sorted(map(str, latest))
    assert spark.read.parquet(f"{store}/{table}").count() == sum(1 for _ in stored.collect())
    assert before.items() <= files(f"{store}/{table}").items()


def test_edited_catalog_equals_plain_fold(spark, sf001):
    entries = {(r.database_name, r.table_name): r for r in catalog.build_catalog(spark, sf001).collect()}
    expected = {}
    folded = {}
    for e in spark.read.parquet(f"{sf001}/catalog_edits.parquet").collect():
        valid = e.action == "confirm" or e.action == "static" and e.value in (None, "true", "false") or e.action == "event_date" and e.value is not None
        if valid and e.edited_at <= T0:
            key = (e.database_name, e.table_name, e.action)
            folded[key] = max(folded.get(key, (dt.datetime.min, "")), (e.edited_at, e.value or ""))
    for key, r in entries.items():
        confirm, static, event = (folded.get((*key, action)) for action in ("confirm", "static", "event_date"))
        expected[key] = ("confirmed" if confirm else r.review_status, None if confirm else r.conflict_type,
                         static[1] != "false" if static else r.is_static, event[1] if event else None, bool(confirm or static or event))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in runs.apply_catalog_edits(spark, sf001).collect()}
    assert got == expected and any(r[-1] for r in got.values())


def test_manual_acknowledgement_keeps_an_earlier_one(spark, sf001, tmp_path):
    store = str(tmp_path)
    first = runs.acknowledge_alerts(spark, sf001, EARLIER, store=store).orderBy("alert_id").collect()
    assert first and all(r.ack_by == "alerter" and r.acknowledged_at == dt.datetime(2026, 6, 30) for r in first)
    every = {r.alert_id for r in runs.acknowledge_alerts(spark, sf001).collect()}
    fresh = sorted(every - {r.alert_id for r in first})[:1]
    at = dt.datetime(2026, 6, 30, 12)
    # Acknowledgements made up for the test.
    manual = spark.createDataFrame([(i, at, "sam") for i in [first[0].alert_id, *fresh]], "alert_id string, acked_at timestamp, actor string")
    acks = {r.alert_id: (r.acknowledged_at, r.ack_by) for r in runs.acknowledge_alerts(spark, sf001, AS_OF, store, manual).collect()}
    assert acks[first[0].alert_id] == (dt.datetime(2026, 6, 30), "alerter")
    assert all(acks[i] == (at, "sam") for i in fresh)


def test_appended_history_keeps_earlier_runs(spark, sf001, tmp_path):
    counts = lambda df: {r.run_date: r.rows for r in df.collect()}
    given = spark.read.parquet(f"{sf001}/check_history.parquet").groupBy(F.to_date("run_ts").alias("run_date")).agg(F.count("*").alias("rows"))
    after = counts(runs.append_check_history(spark, sf001, AS_OF, str(tmp_path)))
    verdicts = spark.read.parquet(f"{tmp_path}/check_history").count()
    expected = counts(given)
    expected[T0.date()] = expected.get(T0.date(), 0) + verdicts
    assert after == expected and verdicts > 0
    assert counts(runs.append_check_history(spark, sf001, AS_OF, str(tmp_path))) == expected


def test_answers_clear_scopes_and_reelect_the_concept_left(spark):
    import json

    # Made-up annotations for the test: an adjudicator moves d.a from concept c to k and says that it has no scope.
    body = {"description": {"what_it_is": "x", "purpose": "y"}, "summary": "s", "grain": "g", "concept": "k", "source_type": "finance", "scope": None,
            "variables": [], "monitor_frequency_weeks": 1, "expected_cadence_weeks": 1.0, "requires_dedup": False, "dedup_method": "none",
            "dedup_key": [], "authority_confidence": 0.9, "is_static": False}
    payload = json.dumps({"answer": body, "confidence": 0.9, "note": "n"})
    parsed = cat.parse_annotations(spark.createDataFrame([("d", "a", "adjudicator", "p", T0, payload)],
        "database_name string, table_name string, annotator string, provider string, annotated_at timestamp, payload string"))
    entry = lambda table, concept, scope, review, sure: ("d", table, concept, scope, "finance", sure, False, "none", [], None, None, None, review, False)
    entries = spark.createDataFrame([entry("a", "c", "eu", "needs_review", 0.95), entry("b", "c", "eu", "auto", 0.9), entry("e", "k", None, "auto", 0.5),
                                     entry("z", "other", None, "auto", 0.5)],
        "database_name string, table_name string, concept string, scope string, source_type string, authority_confidence double, requires_dedup boolean, "
        "dedup_method string, dedup_key array<string>, version_col string, delete_col string, conflict_type string, review_status string, is_static boolean")
    got = {r.table_name: (r.concept, r.review_status, r.authoritative, r.use_instead) for r in runs.resolved_catalog(entries, parsed).collect()}
    assert got == {"a": ("k", "confirmed", True, None), "b": ("c", "auto", True, None), "e": ("k", "auto", False, "d.a")}
