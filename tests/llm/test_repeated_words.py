"""Removal of earlier word sequences against a plain version, and the index against counting."""

import random
import re

import numpy as np
import pytest

from tidewatch.llm.fm_index import FmIndex
from tidewatch.llm.repeated_words import without_earlier_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows):
    texts = {i: WORD.findall(text or "") for i, text in rows}
    first = {}
    for i in sorted(x for x in texts if x is not None):
        for at in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][at : at + 13]), i)
    out = set()
    for i, words in texts.items():
        gone = set()
        for at in range(len(words) - 12):
            if i is not None and first[tuple(words[at : at + 13])] < i:
                gone.update(range(at, at + 13))
        out.add((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return out


def rows_with_repeats():
    draw = random.Random(11)
    vocabulary = ["a", "A", "é", "the", "of", "x y", "\x1c", "ocean", "Ocean", "<b>"] + [f"w{i}" for i in range(40)]
    text = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    common, pool = text(30), [text(40) for _ in range(5)]
    rows = []
    for i in range(120):
        words = text(draw.choice([0, 3, 12, 13, 20, 60]))
        if i % 3 == 0:
            words += common[draw.randrange(5) : 30 - draw.randrange(5)] + text(draw.randrange(15))
        if i % 4 == 0:
            words += draw.choice(pool)[draw.randrange(20) :]
        rows.append((i * 7 % 120, draw.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200 + i, " ".join(pool[0])) for i in range(20)]  # copies
    rows += [(300, "a " * 5000), (301, "a " * 12), (302, "a " * 13), (303, None), (304, ""), (None, " ".join(pool[0])), (305, "x" * 200_000)]
    return rows


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 2000, "crowd": 2}], ids=["defaults", "small shards, crowded names"])
def test_equals_plain_version(spark, options):
    rows = rows_with_repeats()
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id int, text string, name int, key string")
    found = without_earlier_words(table, **options).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == plain(rows)


def test_text_ids_repeated_rows_and_empty_table(spark):
    words = " ".join(f"w{i}" for i in range(15))
    table = spark.createDataFrame([("b", words), ("a", words), ("b", words)], "doc_id string, text string")
    assert sorted((r.doc_id, r.n_removed) for r in without_earlier_words(table).collect()) == [("a", 0), ("b", 15), ("b", 15)]
    assert without_earlier_words(table.limit(0)).collect() == []


def test_index_counts_patterns():
    draw = np.random.default_rng(2)
    symbols = np.append(np.where(draw.random(3000) < 0.05, 0, draw.integers(1, 6, 3000)), 0)
    index = FmIndex(symbols)
    text = symbols.tolist()
    for size in (1, 2, 4):
        for at in draw.integers(0, 2990, 60):
            pattern = text[at : at + size]
            if 0 in pattern:
                continue
            low, high = index.starts[pattern[-1:]], index.starts[np.array(pattern[-1:]) + 1]
            for symbol in pattern[-2::-1]:
                low, high = index.extend(np.array([symbol]), low, high)
            places = [i for i in range(len(text)) if text[i : i + size] == pattern]
            assert sorted(index.order[low[0] : high[0]]) == places
