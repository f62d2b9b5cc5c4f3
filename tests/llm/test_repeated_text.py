import random

from tidewatch.llm.repeated_text import without_repeats


def brute_force(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                removed[start : start + 100] = [True] * 100
            seen.add(window)
        spans = sum(now and not before for before, now in zip([False, *removed], removed))
        out[i] = (len(data), sum(removed), spans, bytes(x for x, gone in zip(data, removed) if not gone))
    return out


def test_removed_bytes_match_brute_force(spark):
    draw = random.Random(6)
    text = lambda n: "".join(draw.choice("abcdé 🙂\n") for _ in range(n))
    shared = [text(n) for n in (60, 99, 100, 101, 130, 400, 3000)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 5000, "ab" * 2000, "abc " * 100]
    for _ in range(60):
        texts.append("".join(draw.choice([text(draw.randint(1, 90)), draw.choice(shared)]) for _ in range(draw.randint(1, 8))))
    texts += [texts[20], texts[21][5:], texts[22] + "end"]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    found = without_repeats(spark.createDataFrame(rows + [rows[30]], "doc_id long, text string, start int").repartition(6)).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute_force(texts)


def test_short_texts_that_repeat_within_themselves(spark):
    draw = random.Random(7)
    texts = ["Eran. " * 23 + "He came later."]
    for size in range(100, 170):
        period = "".join(chr(draw.randint(97, 122)) for _ in range(draw.randint(1, 68)))
        texts.append((period * size)[:size])
        texts.append("".join(chr(draw.randint(97, 122)) for _ in range(90)) + (period[::-1] + "-") * (size // len(period)))
    found = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute_force(texts)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
