"""Benchmark decontamination: find test items inside documents of any length.

The similarity of a short item to a long document says nothing, so the search is for containment.  A document that holds
the share ``c`` of an item's shingles has each minimum of its MinHash signature with probability ``c``.  Signatures are
as long as an item's size asks for: one shingle more than a document may lack, which finds every pair, or for large items as
many as leave a chance of ``MISSED`` to overlook one.  Only minima are looked up; the shingles of an item are counted
in the few documents that have one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewatch.llm.arrow import slices, tidied
from tidewatch.llm.shingles import mixed, shingle_hashes, word_hashes
from tidewatch.session import ship_package

SHINGLE = 5

#: Greatest chance that an item's signature misses a document which holds the asked share of it.
MISSED = 1e-9

#: Bytes of item shingles that may be sent to every task at once; more items are searched in blocks.
BLOCK_BYTES = 64 << 20


def signature_size(size: int, share: float) -> int:
    """Minima to look up for an item of ``size`` distinct shingles."""
    certain = size - math.ceil(share * size) + 1
    return certain if share >= 1 else min(certain, math.ceil(math.log(MISSED) / math.log(1 - share)))


def item_shingles(items: DataFrame) -> DataFrame:
    """``item_id``, words per shingle, and the item's distinct shingle hashes in the order of their MinHash values.

    Items with fewer words than a shingle have one, all of them; items without words have no row."""
    schema = T.StructType([items.schema["item_id"], T.StructField("width", T.IntegerType()), T.StructField("shingles", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1):
                words, item = word_hashes(piece.column(1))
                ends = np.searchsorted(item, np.arange(piece.num_rows + 1))
                own, widths, shingles = [], [], []
                for i in np.flatnonzero(np.diff(ends)).tolist():
                    width = min(SHINGLE, int(ends[i + 1] - ends[i]))
                    hashes = np.unique(shingle_hashes(words[ends[i] : ends[i + 1]], item[ends[i] : ends[i + 1]] - i, width)[0])
                    own.append(i)
                    widths.append(width)
                    shingles.append(hashes[np.argsort(mixed(hashes))].tobytes())
                columns = [piece.column(0).take(pa.array(own, pa.int64())), pa.array(widths, pa.int32()), pa.array(shingles, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return items.select("item_id", "text").mapInArrow(tidied(read), schema)


@dataclass(frozen=True)
class Index:
    """Items whose shingles have the same number of words."""

    width: int
    items: np.ndarray  # their places in the block
    shingles: np.ndarray  # of all items ...
    starts: np.ndarray  # ... and where those of each start
    minima: np.ndarray  # sorted signature shingles ...
    owners: np.ndarray  # ... and the items that they are of

    @classmethod
    def of(cls, width: int, items: list[int], shingles: list[np.ndarray], share: float) -> Index:
        signatures = [own[: signature_size(len(own), share)] for own in shingles]
        minima, owners = np.concatenate(signatures), np.repeat(np.arange(len(items)), [len(own) for own in signatures])
        order = np.argsort(minima, kind="stable")
        starts = np.cumsum([0, *[len(own) for own in shingles]])
        return cls(width, np.array(items), np.concatenate(shingles), starts, minima[order], owners[order])


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    counts = ends - starts
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def leaks(words: np.ndarray, text: np.ndarray, index: Index, share: float) -> Iterator[tuple[int, int, float]]:
    """(text, item, contained share) of each item that a text holds."""
    hashes, text = shingle_hashes(words, text, index.width, short=False)
    first, last = np.searchsorted(index.minima, hashes), np.searchsorted(index.minima, hashes, side="right")
    hit = np.flatnonzero(last > first)
    if not len(hit):
        return
    owners = index.owners[ranges(first[hit], last[hit])]
    texts, candidates = np.unique(np.stack([np.repeat(text[hit], (last - first)[hit]), owners]), axis=1)
    for one in np.unique(texts).tolist():
        own = np.unique(hashes[np.searchsorted(text, one) : np.searchsorted(text, one, side="right")])
        items = candidates[texts == one]
        sizes = index.starts[items + 1] - index.starts[items]
        wanted = index.shingles[ranges(index.starts[items], index.starts[items + 1])]
        held = own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted
        found = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes) - sizes)
        for i in np.flatnonzero(found >= share * sizes).tolist():
            yield one, int(index.items[items[i]]), found[i] / sizes[i]


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.75) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Returns ``doc_id``, ``item_id``
    and ``containment``, the share of the item's distinct five-word shingles that occur in the document, where it is
    at least ``share``.  Items of fewer words are searched as one sequence; items and documents
    without words match nothing.  Repeated rows give repeated pairs; other columns are ignored.

    Spark tasks hash the items.  Their shingles go to the tasks that read documents in blocks of at most ``BLOCK_BYTES``, each with
    a pass over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = T.StructType([docs.schema["doc_id"], items.schema["item_id"], T.StructField("containment", T.DoubleType())])
    item_type = to_arrow_schema(schema).field("item_id").type
    docs = docs.select("doc_id", "text")

    def search(names: list, indexes: list[Index]) -> DataFrame:
        block = spark.sparkContext.broadcast((names, indexes))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, indexes = block.value
            for batch in batches:
                for piece in slices(batch, 1):
                    words, text = word_hashes(piece.column(1))
                    found = [pair for index in indexes for pair in leaks(words, text, index, share)]
                    own = piece.column(0).take(pa.array([x[0] for x in found], pa.int64()))
                    item = pa.array([names[x[1]] for x in found], item_type)
                    yield pa.RecordBatch.from_arrays([own, item, pa.array([x[2] for x in found], pa.float64())], names=schema.names)

        return docs.mapInArrow(tidied(find), schema)

    found = spark.createDataFrame([], schema)
    for names, indexes in item_blocks(item_shingles(items), share):
        found = found.unionByName(search(names, indexes))
    return found


def item_blocks(items: DataFrame, share: float) -> Iterator[tuple[list, list[Index]]]:
    """The ids and indexes of hashed items in blocks of bounded size, one at a time on the driver."""
    names, by_width, size = [], {}, 0
    block = lambda: (names, [Index.of(width, *zip(*own), share) for width, own in sorted(by_width.items())])
    for row in items.toLocalIterator():
        by_width.setdefault(row.width, []).append((len(names), np.frombuffer(row.shingles, np.uint64)))
        names.append(row.item_id)
        size += len(row.shingles)
        if size > BLOCK_BYTES:
            yield block()
            names, by_width, size = [], {}, 0
    if names:
        yield block()


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contained_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
