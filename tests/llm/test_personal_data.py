import random
import re

from tidewatch.llm.personal_data import personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def brute_force(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if is_valid(kind, m[0])]


def spans(spark, texts):
    rows = personal_spans(spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, base string"))
    return {row.doc_id: (list(map(tuple, row.base)), list(map(tuple, row.found))) for row in rows.collect()}


def test_base_spans_match_brute_force(spark):
    # all addresses and numbers here are made up for the test
    draw = random.Random(4)
    parts = ["a@b.co", "_x@y.com.", "@", ".", "1.2.3.4", "256.1.1.1", "001.2.3.04", "+1 (245) 555-0415", "4472 1940 6217 7086", "4111-1111-1111-1111", " ", "é", "🙂", "-", "+", "9", "x", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(600)]
    texts += [None, "", "1" * 30_000, "1 " * 30_000, "a" * 100_000, "1." * 20_000, "4111111111111111", "x 4111 1111 1111 1111 +44 20 7946 0958"]
    found = spans(spark, texts)
    assert {i: base for i, (base, _) in found.items()} == {i: brute_force(text) for i, text in enumerate(texts)}


def test_contexts_reveal_other_identifiers(spark):
    # made-up mail addresses and member numbers
    texts = [f"Hello. please contact person{i}@mail.example today" for i in range(30)] + ["Please contact X-77123-B today", "we sold 77123-B pieces"]
    found = spans(spark, texts)
    assert found[30] == ([], [("identifier", 15, 24)])
    assert found[31] == ([], [])


def test_empty_table(spark):
    assert spans(spark, []) == {}
