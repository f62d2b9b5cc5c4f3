"""Groups of documents whose word shingles have a Jaccard similarity of at least 0.75.

Each shingle set is drawn as a wide bit sketch in which every shingle flips one bit.  The Hamming distance of
two sketches is at most the number of shingles that only one of the sets has.  Sets are joined per
band of sizes: the sketch of a band has so many blocks that two similar sets agree on some of them, and agreeing blocks
make candidates, which are verified on the whole sets.  Sets too small to fill blocks are joined on single shingles.

Of sets that share a block, each is first compared with one of them, in an order that differs by block.
Only where that leaves a block with sets of several components are the others compared, so a large group of near
copies costs a few comparisons for each member and not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.arrow import slices, tidied
from tidewatch.llm.components import components
from tidewatch.llm.shingles import mixed, shingle_sets
from tidewatch.llm.store import sized, stored
from tidewatch.session import ship_package

#: Least similarity, in hundredths.
PERCENT = 75

#: Sets below this size are joined on single shingles.
SMALL = 64

#: Blocks on which two sets agree on average when they are just similar enough and differ in size as
#: much as they can; such a pair is missed with a probability of about exp(-AGREEING), others far less often.
AGREEING = 14

#: Texts that a task compares with one other at most.
PARTNERS = 1_000

#: Blocks of a set that are remembered with its next one, so that two sets meet in one block and not in all they share.
REMEMBERED = 16

#: Words of 64 bits in the sketch that rules out dissimilar candidates.
SKETCH = 16


@lru_cache(None)
def band_start(band: int, percent: int) -> int:
    """The least size in a band. A set and any similar larger one lie in the same or in adjacent bands."""
    if band == 0:
        return 1
    last = band_start(band - 1, percent)
    return max(last + 1, (last - 1) * 100 // percent + 1)


@lru_cache(None)
def band_of(size: int, percent: int) -> int:
    band = 0
    while band_start(band + 1, percent) <= size:
        band += 1
    return band


@lru_cache(None)
def band_blocks(band: int, percent: int) -> int:
    """Blocks of a band's sketch: the least number with ``AGREEING`` blocks that are equal and not empty."""
    common = band_start(band + 1, percent) - 1
    different = common * (100 - percent) / percent
    blocks = 8
    while blocks * exp(-different / blocks) * (1 - exp(-common / blocks)) < AGREEING:
        blocks += max(1, blocks // 50)
    return blocks


def join_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which similar sets share one; ``shingles`` is sorted and distinct."""
    size = len(shingles)
    keys = []
    if size * percent < SMALL * 100:
        # in any order, similar sets share one of so many first elements
        keys.append(mixed(shingles[: size - ceil(size * percent / 100) + 1]))
    if size >= SMALL:
        own = band_of(size, percent)
        # the flipped bits of a block are named by the XOR of their hashes: were a block only 64 bits wide, those
        # with few shingles would be equal in unrelated sets, the more often the more sets there are
        high, bits = shingles >> np.uint64(32), mixed(shingles)
        for band in (own - 1, own):
            block = (high * np.uint64(band_blocks(band, percent))) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(block, prepend=np.uint64(2**63)))
            name = mixed(block[starts] + np.uint64((band + 1) << 40))
            keys.append(mixed(np.bitwise_xor.reduceat(bits, starts) + name))
    return np.concatenate(keys) if keys else shingles


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """64 * SKETCH bits, each the parity of the shingles that fall on it."""
    bits = np.bincount((mixed(shingles) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """A fingerprint that equal sets share."""
    return int((mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def describe(docs: DataFrame, percent: int) -> DataFrame:
    """Per document, the size, fingerprint, sketch and join keys of its shingle set.

    A task gives the keys of equal sets once.
    """
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType())]
    arrays = [T.StructField(name, T.ArrayType(T.LongType())) for name in ("sketch", "keys")]
    schema = T.StructType([docs.schema["doc_id"], *fields, *arrays])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, 1):
                sizes, ids, sketches, keys = [], [], [], []
                for shingles in shingle_sets(part.column(1)):
                    own = set_id(shingles)
                    new = len(shingles) > 0 and own not in seen
                    seen.add(own)
                    sizes.append(len(shingles))
                    ids.append(own if len(shingles) else None)
                    sketches.append(parity_sketch(shingles))
                    keys.append(join_keys(shingles, percent).view(np.int64) if new else np.empty(0, np.int64))
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, listed(sketches), listed(keys)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(tidied(read), schema)


def listed(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays) if arrays else np.empty(0, np.int64)))


def may_be_similar(percent: int) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` allow a similarity of ``percent``."""
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    distance = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH))
    least, most = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    return (least * 100 >= most * percent) & (distance * (100 + percent) <= sizes * (100 - percent))


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids that are similar, by their whole sets.

    The text of ``a`` and those of its partners meet in a task, in sorted order, so that one set is kept
    in memory at a time.  Partners are dealt over several tasks where there are more than ``PARTNERS``.
    """
    pairs = stored(pairs, "similarity_pairs")
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("tasks"))
    pairs = pairs.join(tasks, "a").select("a", "b", F.pmod(F.xxhash64("b"), "tasks").alias("task"))
    texts = pairs.unionByName(pairs.select("a", F.col("a").alias("b"), "task").distinct())
    texts = texts.join(sets.select(F.col("set_id").alias("b"), "doc_id"), "b")
    rows = docs.select("doc_id", "text").join(sized(stored(texts, "similarity_texts")), "doc_id").select("a", "b", "text", "task")
    rows = rows.repartition("a", "task").sortWithinPartitions("a", "task", F.col("a") != F.col("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, of_one = None, np.empty(0, np.uint64)
        for batch in batches:
            for part in slices(batch, 2):
                links = []
                for a, b, shingles in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), shingle_sets(part.column(2))):
                    if set_id(shingles) != b:
                        continue  # another text under a repeated id
                    if a == b:
                        one, of_one = a, shingles
                    elif a == one:
                        common = len(np.intersect1d(of_one, shingles, assume_unique=True))
                        if common * 100 >= (len(of_one) + len(shingles) - common) * percent:
                            links.append((a, b))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return stored(rows.mapInArrow(tidied(compare), "a long, b long"), "similarity_links")


def with_parts(rows: DataFrame, column: str, found: DataFrame) -> DataFrame:
    """Add the component of the sets in ``column``; an unlinked set is its own."""
    found = found.select(F.col("node").alias(column), F.col("component").alias(f"{column}_part"))
    return rows.join(found, column, "left").withColumn(f"{column}_part", F.coalesce(f"{column}_part", column))


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths on five-word shingles.

    ``docs`` has ``doc_id`` and ``text``.  Returns for every row ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` that links reach.  Texts without words, null ones too, have no
    shingles and are linked with nothing.  Texts with fewer than five words have one shingle, all of their words.
    Rows with equal texts are linked, also under one repeated ``doc_id``.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    described = stored(describe(docs, percent), "similarity_documents")
    sets = described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    sets = stored(sets, "similarity_set_sizes")

    def candidates(pairs: DataFrame) -> DataFrame:
        """Distinct pairs that sizes and sketches don't rule out."""
        known = pairs.distinct().join(sets.alias("a"), F.col("x") == F.col("a.set_id")).join(sets.alias("b"), F.col("y") == F.col("b.set_id"))
        return known.where(may_be_similar(percent)).select(F.col("x").alias("a"), F.col("y").alias("b"))

    rows = described.select("set_id", F.explode("keys").alias("key"))
    # Running over sorted rows, the first id needs no memory for a block that many sets share.  Each block has an
    # order of its own, so that the members of a large group meet many others of it, not the same one everywhere.
    sharing = Window.partitionBy("key").orderBy(F.xxhash64("key", "set_id"), "set_id").rowsBetween(Window.unboundedPreceding, 0)
    shared = stored(rows.withColumn("first", F.first("set_id").over(sharing)).where("set_id != first"), "similarity_blocks")

    # most sets are linked by one comparison with the least of all sets that they share a block with
    nearest = shared.groupBy("set_id").agg(F.min("first").alias("x")).select("x", F.col("set_id").alias("y"))
    links = verified(candidates(nearest), docs, sets, percent)

    # the others are compared with a first set of their blocks from each component that may be similar
    found = components(links)
    placed = with_parts(with_parts(shared.select("first", "set_id").distinct(), "first", found), "set_id", found)
    apart = placed.where("first_part != set_id_part").select(F.col("first").alias("x"), F.col("set_id").alias("y"))
    possible = stored(candidates(apart), "similarity_possible")
    tried = with_parts(possible, "a", found).groupBy("b", "a_part").agg(F.min("a").alias("a")).select("a", "b")
    links = links.unionByName(verified(tried, docs, sets, percent))
    found = components(links)
    untried = with_parts(with_parts(possible.join(tried, ["a", "b"], "left_anti"), "a", found), "b", found)
    untried = untried.where("a_part != b_part").select("a", "b")

    # and where the rest of a block still has sets of several components, all pairs across them are
    placed = with_parts(shared.select("key", "set_id").distinct(), "set_id", found).withColumnRenamed("set_id_part", "part")
    split = placed.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("key")
    # A pair that met in a block just before this one is not made again; in the first block that it shares it always is.
    before = Window.partitionBy("set_id").orderBy("key").rowsBetween(-REMEMBERED, -1)
    several = placed.join(split, "key", "left_semi").withColumn("met", F.collect_list("key").over(before))
    several = stored(several.join(sets.drop("doc_id"), "set_id"), "similarity_mixed")
    across = (F.col("a.key") == F.col("b.key")) & (F.col("a.part") < F.col("b.part")) & may_be_similar(percent)
    across &= ~F.arrays_overlap("a.met", "b.met")
    others = several.alias("a").join(several.alias("b"), across).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    links = links.unionByName(verified(others.unionByName(untried).distinct(), docs, sets, percent))

    found = components(links)
    placed = described.select("doc_id", "n_shingles", "set_id").join(found, F.col("set_id") == F.col("node"), "left")
    placed = stored(placed.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("part")), "similarity_placed")
    first = placed.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "part", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
