"""Catalog construction, adjudication, event-date and segment choice on rows built here."""

import datetime as dt
import json

from tidewatch.operators import catalog

T0 = dt.datetime(2026, 6, 30, 22)
LISTING = ("snapshot_at timestamp, database_name string, table_name string, engine string, total_rows bigint, "
           "position int, name string, type string, sorting_key string")
ANN = "database_name string, table_name string, annotator string, provider string, annotated_at timestamp, payload string"


def listing_rows(table, engine, cols, rows=10, db="d", at=T0):
    return [(at, db, table, engine, rows, i, n, t, None) for i, (n, t) in enumerate(cols)]


def annotation(**kw):
    # Made-up model annotation for the test.
    body = {"description": {"what_it_is": "x", "purpose": "y"}, "summary": "s", "grain": "g", "concept": "c",
            "source_type": "erp", "scope": None, "variables": [], "monitor_frequency_weeks": 1, "expected_cadence_weeks": 1.0,
            "requires_dedup": False, "dedup_method": "none", "dedup_key": [], "authority_confidence": 0.9, "is_static": False}
    body.update(kw)
    return json.dumps(body)


def test_build_catalog_dedup_spec(spark):
    cdc_cols = [("id", "Int64"), ("_peerdb_version", "Int64"), ("_peerdb_is_deleted", "Int8")]
    listing = spark.createDataFrame(
        listing_rows("repl", "ReplacingMergeTree", cdc_cols) + listing_rows("plain", "MergeTree", [("id", "Int64")])
        + listing_rows("keyed", "ReplacingMergeTree", cdc_cols) + listing_rows("v", "View", [("id", "Int64")], rows=None),
        LISTING)
    ann = spark.createDataFrame([
        ("d", "repl", "maker", "p", T0, annotation()),
        ("d", "plain", "maker", "p", T0, annotation(requires_dedup=True, dedup_method="FINAL")),
        ("d", "keyed", "maker", "p", T0, annotation(dedup_key=["id"])),
        ("d", "v", "maker", "p", T0, annotation(requires_dedup=True)),
    ], ANN)
    got = {r.table_name: (r.requires_dedup, r.dedup_method, r.version_col, r.conflict_type)
           for r in catalog.build_catalog(listing, catalog.parse_annotations(ann)).collect()}
    assert got == {
        "repl": (True, "argmax", "_peerdb_version", "unresolved_dedup"),
        "plain": (True, "final", None, "unresolved_dedup"),
        "keyed": (True, "argmax", "_peerdb_version", None),
        "v": (True, "none", None, None),
    }


def test_apply_adjudications_threshold(spark):
    listing = spark.createDataFrame(listing_rows("a", "MergeTree", [("id", "Int64")]) + listing_rows("b", "MergeTree", [("id", "Int64")]),
                                    LISTING)

    def adj(conf, concept):
        # Made-up adjudicator answer for the test.
        return json.dumps({"answer": json.loads(annotation(concept=concept, authority_confidence=0.95)), "confidence": conf,
                           "note": "n" * 600})

    ann = spark.createDataFrame([
        ("d", "a", "maker", "p", T0, annotation(authority_confidence=0.5)),
        ("d", "b", "maker", "p", T0, annotation(authority_confidence=0.5)),
        ("d", "a", "adjudicator", "p", T0, adj(0.8, "orders")),
        ("d", "b", "adjudicator", "p", T0, adj(0.7, "orders")),
    ], ANN)
    parsed = catalog.parse_annotations(ann)
    entries = catalog.build_catalog(listing, parsed)
    got = {r.table_name: r for r in catalog.apply_adjudications(entries, parsed).collect()}
    assert got["a"].applied and got["a"].concept == "orders" and got["a"].review_status == "confirmed"
    assert got["a"].authority_confidence == 0.95 and got["a"].note is None
    assert not got["b"].applied and got["b"].concept == "c" and got["b"].review_status == "needs_review"
    assert len(got["b"].note) == 500


def test_listing_exclusions_and_column_order(spark):
    rows = (listing_rows("t", "MergeTree", [("b", "String"), ("a", "Int64")]) + listing_rows("t", "MergeTree", [("b", "String")])
            + listing_rows("x_raw_y", "MergeTree", [("a", "Int64")]) + listing_rows("mv", "MaterializedView", [("a", "Int64")])
            + listing_rows("s", "MergeTree", [("a", "Int64")], db="system") + listing_rows("w", "View", [("a", "Int64")], rows=None)
            + listing_rows("old", "MergeTree", [("a", "Int64")], at=T0 - dt.timedelta(days=7)))
    inv = {r.table_name: r for r in catalog.table_inventory(spark.createDataFrame(rows, LISTING)).collect()}
    assert sorted(inv) == ["t", "w"]
    assert inv["t"].columns == ["b:String", "a:Int64"] and inv["t"].n_columns == 2 and not inv["t"].is_view
    assert inv["w"].is_view


def test_fingerprint_ignores_order_and_sees_changes(spark):
    base = [("a", "Int64"), ("b", "String")]
    rows = (listing_rows("same", "MergeTree", base, at=T0 - dt.timedelta(days=7)) + listing_rows("same", "MergeTree", base[::-1])
            + listing_rows("typed", "MergeTree", base, at=T0 - dt.timedelta(days=7)) + listing_rows("typed", "MergeTree", [("a", "Int32"), ("b", "String")])
            + listing_rows("gone", "MergeTree", base, at=T0 - dt.timedelta(days=7)) + listing_rows("born", "MergeTree", base))
    got = {r.table_name: r.change for r in catalog.catalog_diff(spark.createDataFrame(rows, LISTING)).collect()}
    assert got == {"same": "unchanged", "typed": "changed", "gone": "dropped", "born": "new"}


def test_column_flags(spark):
    cols = [("_peerdb_version", "Int64"), ("order_date", "String"), ("net_sales", "Nullable(String)"), ("campaign_name", "String"),
            ("merchant_sku_id", "String"), ("l2_category", "LowCardinality(String)"), ("platform", "LowCardinality(Nullable(String))"),
            ("doc_no", "String"), ("created", "DateTime64(3)")]
    df = spark.createDataFrame(listing_rows("t", "MergeTree", cols), LISTING)
    got = {r.name: r for r in catalog.classify_columns(df).collect()}
    assert got["_peerdb_version"].technical and not got["_peerdb_version"].measure
    assert got["order_date"].date_candidate and got["created"].date_candidate
    assert got["net_sales"].measure and not got["net_sales"].segment
    assert got["campaign_name"].entity and got["merchant_sku_id"].entity
    assert got["l2_category"].category and not got["l2_category"].segment
    assert got["platform"].segment
    assert got["doc_no"].identifier
