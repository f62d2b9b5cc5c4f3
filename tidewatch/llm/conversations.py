"""The trie of conversation prefixes: what conversations share from their first turn on.

A node is a sequence of turns, named by a chained 128-bit digest.  Its own figures come from one aggregate over all
conversations.  Figures of whole subtrees are summed in shards of conversations: each shard numbers the prefixes that it
holds by a minimal perfect hash, and adds values up from the deepest slots to the root in flat arrays.  A node's own value
lies in one shard only, that of its first conversation, so the sums of the shards add up, however hot a prefix is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.arrow import whole_groups
from tidewatch.llm.shingles import mixed
from tidewatch.llm.store import stored
from tidewatch.session import ship_package

#: Digest of the node without turns.
ROOT = bytes(16)

#: Bytes of turns gathered in a shard of whole conversations, and conversation ids in one text of ids.
SHARD_BYTES, IDS = 64 << 20, 1024

NODE = "node binary, parent binary, depth long"


def arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches."""
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*part), schema.types)], schema=schema)


def node_paths(turns: DataFrame) -> DataFrame:
    """The nodes on the path of each conversation, root included.

    ``turns`` has ``conv_id``, ``turn``, ``digest``, null where a row only names its conversation, and ``size``.  Returns ``conv_id``, ``node``,
    ``parent``, ``depth``, ``size`` of the last turn and ``ends``, whether the conversation does.  Turns are read one after the other.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("ends", pa.bool_())])

    def paths(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, lambda row: row["conv_id"]):
            node, parent, depth, size = ROOT, None, 0, 0
            for turn in own:
                if turn["digest"] is None:
                    continue
                yield conv_id, node, parent, depth, size, False
                node, parent, depth, size = hashlib.blake2b(node + turn["digest"], digest_size=16).digest(), node, depth + 1, turn["size"]
            yield conv_id, node, parent, depth, size, True

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return ordered.mapInArrow(lambda batches: in_batches(paths(arrays(batches)), schema), f"conv_id long, {NODE}, size long, ends boolean")


class Slots:
    """A minimal perfect hash of distinct 128-bit keys: each has a slot of its own below their number.

    Keys that meet no other one at a level keep the place they hash to; the rest go on to the next level.  The key of each slot is
    kept, so that a lookup can tell another key with the same place.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.empty_like(keys)
        taken, rest = 0, keys
        while len(rest):
            place = self.places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            settled = alone[place]
            self.keys[slots[place[settled]]] = rest[settled]
            taken, rest = taken + int(settled.sum()), rest[~settled]

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys[:, 0] + mixed(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that the table does not hold."""
        found = np.full(len(keys), -1)
        open_keys = np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            place = slots[self.places(keys[open_keys], level, len(slots))]
            found[open_keys] = place
            open_keys = open_keys[place < 0]
        found[found >= 0] = np.where((self.keys[found[found >= 0]] == keys[found >= 0]).all(axis=1), found[found >= 0], -1)
        return found


def digests(column: pa.Array) -> np.ndarray:
    """16-byte values as rows of two numbers; null as zeros, which is the root's."""
    return np.frombuffer(b"".join(x or ROOT for x in column.to_pylist()), np.uint64).reshape(-1, 2)


def subtree_sums(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Children, leaves and saved tokens of the shard's rows, summed for each of its nodes."""
    nodes, parents, depth = digests(shard["node"]), digests(shard["parent"]), shard["depth"].to_numpy()
    order = np.lexsort((nodes[:, 1], nodes[:, 0]))
    first = order[np.append(True, (np.diff(nodes[order].view(np.int64), axis=0) != 0).any(axis=1))]
    table = Slots(nodes[first])
    parent, depths = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
    slots = table.of(nodes[first])
    parent[slots], depths[slots] = table.of(parents[first]), depth[first]

    at, own = table.of(nodes), shard["own"].to_numpy(zero_copy_only=False)
    sums = {name: np.zeros(len(first), np.int64) for name in ("n_children", "n_leaves", "saved_tokens")}
    np.add.at(sums["n_leaves"], at, shard["leaf"].to_numpy())
    np.add.at(sums["saved_tokens"], at, shard["saved"].to_numpy())
    np.add.at(sums["n_children"], parent[at[own & (depth > 0)]], 1)
    by_depth = np.argsort(depths, kind="stable")
    for level in reversed(np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1)[1:]):
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(sums[name], parent[level], sums[name][level])
    kept = np.flatnonzero(sums["n_children"] + sums["n_leaves"] + sums["saved_tokens"])
    keys = pa.array([x.tobytes() for x in table.keys[kept]], pa.binary())
    return pa.RecordBatch.from_arrays([keys, *(pa.array(x[kept]) for x in sums.values())], names=["node", *sums])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, joined in order.

    Ids are joined to texts of a bounded number of ids first, and these are hashed one after the other.
    """
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))

    def hashed(rows: Iterator[dict]) -> Iterator[tuple]:
        for node, parts in groupby(rows, lambda row: row["node"]):
            digest = hashlib.sha256(next(parts)["ids"].encode())
            for part in parts:
                digest.update(f",{part['ids']}".encode())
            yield node, digest.hexdigest()

    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    return texts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(
        lambda batches: in_batches(hashed(arrays(batches)), schema), "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every distinct prefix of the conversations, with what it and the prefixes below it hold.

    ``turns`` has ``conv_id``, a whole number, ``turn``, ``role`` and ``text``.  Turns are ordered by ``turn``, null first; turns with equal numbers,
    repeated rows included, all count, in an order that depends on their contents only.  A null role or text is an empty one.  Rows without ``conv_id`` are
    left out.  ``conversations`` may name further conversations by ``conv_id``, which have no turns and end at the root.  Other columns are
    ignored.  Empty tables have no nodes.

    Returns one row per node: ``conv_id``, its smallest conversation, ``depth``, ``parent_conv_id``, null for the root, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens``, the UTF-8 bytes of turns that later conversations share with an earlier one, and ``ends_sha256`` of the ids of those
    that end there.  Leaves and saved tokens count the whole subtree.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id).distinct(), allowMissingColumns=True)
    paths = stored(node_paths(rows.where("conv_id is not null")), "conversation_paths")

    nodes = paths.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("size").alias("size"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"))
    nodes = stored(nodes, "conversation_nodes")

    path = ["conv_id", "node", "parent", "depth"]
    own = nodes.select(*path, F.expr("cast(n_ends = n_convs as long)").alias("leaf"), F.expr("(n_convs - 1) * size").alias("saved"), F.lit(True).alias("own"))
    passed = paths.select(*path, F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved"), F.lit(False).alias("own"))
    sums = own.unionByName(passed).repartition("conv_id").sortWithinPartitions("conv_id").mapInArrow(
        lambda batches: map(subtree_sums, whole_groups(batches, "conv_id", shard_bytes)), "node binary, n_children long, n_leaves long, saved_tokens long")
    sums = sums.groupBy("node").agg(*(F.sum(x).alias(x) for x in ("n_children", "n_leaves", "saved_tokens")))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, "node").join(end_digests(paths.where("ends").select("node", "conv_id")), "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
