import random

import pytest

from tidewatch.llm.similarity_join import similar_groups


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = list(map(shingles, texts))
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in range(len(texts))}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return words


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    line = "this very line occurs in a great many of the documents here".split()
    out = [None, "", " \n", "one", "ONE", "one two", "one two three four five six seven eight", "one two three four five six seven eight nine"]
    for size in (6, 12, 30, 63, 66, 85, 120, 300, 1500, 9000):
        base = draw.choices(vocabulary, k=size)
        # each shingle change costs five, so these lie on both sides of the limit
        for edits in (0, 0, 1, size // 50, size // 38, size // 34, size // 30, size // 26):
            out.append(" ".join(edited(draw, base, edits)))
        out.append(" ".join(base[: int(size * 0.76)]))
        out.append(" ".join(base + draw.choices(vocabulary, k=int(size * 0.32))))
    chain = draw.choices(vocabulary, k=200)
    for _ in range(25):
        chain = edited(draw, chain, 4)
        out.append(" ".join(chain))
    out += [" ".join(draw.choices(vocabulary, k=draw.randint(3, 60)) + line) for _ in range(60)]
    group = draw.choices(vocabulary, k=150)  # a large group, many pairs of which are just below the limit
    out += [" ".join(edited(draw, group, draw.randint(0, 6))) for _ in range(120)]
    draw.shuffle(out)
    return out


def test_components_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, set_id string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_groups(docs.repartition(5)).collect()}
    assert found == brute_force(texts)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
