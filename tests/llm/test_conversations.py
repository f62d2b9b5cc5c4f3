"""The conversation trie against one built in a dictionary, and its hash table."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from tidewatch.llm import conversations as trie

COLUMNS = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"


def plain(rows, turnless=()):
    given = defaultdict(list, {c: [] for c in turnless})
    for conv, turn, role, text in rows:
        if conv is not None:
            given[conv].append((-1 if turn is None else turn, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in given.items():
        path = tuple(x[1:] for x in sorted(own))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    saved, leaves, children = defaultdict(int), defaultdict(int), defaultdict(int)
    parents = {node[:-1] for node in members if node}
    for node, own in members.items():
        children[node[:-1]] += bool(node)
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:d]] += node not in parents
    return sorted(
        (min(own), len(n), min(members[n[:-1]]) if n else None, len(own), children[n], leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, own in members.items()
    )


def found(spark, rows, turnless=None, **options):
    listed = turnless and spark.createDataFrame([(c,) for c in turnless], "conv_id long")
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, node string")
    return sorted(tuple(r[c] for c in COLUMNS) for r in trie.prefix_trie(table, listed, **options).collect())


def made_up_turns(conversations=150):
    """Invented chat turns of few kinds, so that many conversations share their beginnings."""
    draw = random.Random(3)
    rows = []
    for c in range(conversations):
        for turn in range(draw.choice([1, 2, 3, 9, 14])):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", draw.choice(["hello", "hé", "yes", ""])))
    return rows


def test_trie_equals_plain_version(spark):
    rows = made_up_turns()
    rows += [(5000 + i, t, "user", "the same") for i in range(0, 3000, 5) for t in range(3)]  # copies, over several texts of ids
    rows += [(7, None, None, None), (7, 1, "user", "hello"), (8, 0, "user", "hello"), (8, 0, "user", "hello"), (None, 0, "user", "lost"), (9001, 0, "user", "x" * 100_000)]
    assert found(spark, rows) == plain(rows)


def test_small_shards_add_up(spark):
    rows = made_up_turns(40)
    assert found(spark, rows, shard_bytes=500) == plain(rows)


def test_empty_table_and_turnless_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [], [4, 4, 3]) == plain([], [3, 4])
    rows = [(3, 0, "user", "hello")]
    assert found(spark, rows, [1, 3]) == plain(rows, [1])


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    keys[:100, 0] = keys[0, 0]  # equal halves
    table = trie.Slots(keys)
    assert sorted(table.of(keys)) == list(range(5000))
    assert (table.of(keys + np.uint64(1)) == -1).all()
