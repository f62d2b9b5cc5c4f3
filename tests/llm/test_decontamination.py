import random

from tidewatch.llm import decontamination

DOCS, ITEMS = "doc_id long, text string, item_id int", "item_id long, text string, doc_id int"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def holds(text, item):
    words, own = (text or "").lower().split(), (item or "").lower().split()
    if not own:
        return 0
    if len(own) < 5:
        return float(any(words[i : i + len(own)] == own for i in range(len(words))))
    return len(shingles(text) & shingles(item)) / len(shingles(item)) if len(words) >= 5 else 0


def test_pairs_match_brute_force(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice("abcdefghijklmnopqrst") * 2 for _ in range(n))
    items = [text(n) for n in (1, 3, 4, 5, 6, 12, 30, 60, 300)] + [None, "", "twice over it goes on", "twice over it goes on"]
    docs = [None, "", " ", "aa", text(40_000)]
    for item in items[:9]:
        words = item.split()
        docs += [f"{text(50)} {item.upper()}\n{text(500)}", " ".join(words[: len(words) * 3 // 4]), f"{text(9)} {' '.join(words[: -(len(words) // 6) or None])}"]
    docs += ["so twice  over it\tgoes on", docs[5]]
    found = decontamination.contained_items(
        spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], DOCS), spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], ITEMS)
    )
    want = {(d, i): holds(a, b) for d, a in enumerate(docs) for i, b in enumerate(items) if holds(a, b) >= 0.75}
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == want
    assert found.columns == ["doc_id", "item_id", "containment"]


def test_blocks_and_empty_tables(spark, monkeypatch):
    docs, items = spark.createDataFrame([(1, "one two three four five six", 0)], DOCS), spark.createDataFrame([(1, "two three four five six", 0), (2, "one", 0)], ITEMS)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 3)
    assert {r.item_id for r in decontamination.contained_items(docs, items).collect()} == {1, 2}
    assert decontamination.contained_items(docs, items.limit(0)).collect() == []
    assert decontamination.contained_items(docs.limit(0), items).collect() == []


def test_signatures_find_every_document_that_lacks_a_quarter():
    for size in (1, 2, 3, 4, 5, 7, 8, 40, 59):
        lacking = max(n for n in range(size + 1) if size - n >= 0.75 * size)
        assert decontamination.signature_size(size, 0.75) in (lacking + 1, 15)
    assert decontamination.signature_size(10_000, 0.75) == 15
    assert decontamination.signature_size(10_000, 1) == 1


def test_ids_of_other_types(spark):
    docs = spark.createDataFrame([("a", "one two three four five six")], "doc_id string, text string")
    for kind, item in [("int", 7), ("string", "seven")]:
        items = spark.createDataFrame([(item, "two three four five six")], f"item_id {kind}, text string")
        assert [tuple(row) for row in decontamination.contained_items(docs, items).collect()] == [("a", item, 1.0)]
