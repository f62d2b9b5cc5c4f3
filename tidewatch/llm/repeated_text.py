"""Removal of passages that occurred earlier in the corpus, to the byte.

Every window of ``WIDTH`` bytes that equals an earlier one is removed.  Windows are not sorted one by one: a window is named by
the least hash of the short strings in it, so equal windows share a name, and neighbouring windows with the same name
form a run.  A run that occurred before in full is a repeat as a whole.  Only where different runs share a name are their
windows compared singly, and those of a run that repeats within itself with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.arrow import slices
from tidewatch.llm.shingles import mixed
from tidewatch.llm.store import stored
from tidewatch.session import ship_package

#: Bytes of a repeat at least, and of the short strings that name it.
WIDTH, GRAM = 100, 32

#: Short strings in a window.
SPAN = WIDTH - GRAM + 1

BYTES = np.random.default_rng(99).integers(1, 2**63, 256, dtype=np.uint64)
STEP = 0x9E3779B97F4A7C15


class Hashes:
    """Hashes of all substrings of a text, from one running sum."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        size = len(data)
        if size >= len(Hashes.powers):
            length = 2 * size + 1
            factors = [np.append(np.uint64(1), np.full(length, x, np.uint64)) for x in (STEP, pow(STEP, -1, 2**64))]
            Hashes.powers, Hashes.inverses = map(np.cumprod, factors)
        values = BYTES[np.frombuffer(data, np.uint8)] * self.powers[:size]
        self.sums = np.append(np.uint64(0), np.cumsum(values))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice, at: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[at])

    def all(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes."""
        count = len(self.sums) - width
        return self.of(slice(0, count), slice(width, None), slice(0, count))


def extremes(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``SPAN`` neighbours."""
    count, size = len(values) - SPAN + 1, 1
    while size * 2 <= SPAN:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:count], values[SPAN - size : SPAN - size + count])


def runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Name, hash, start and number of windows of each run, and whether one of its windows may occur in it again.

    Texts shorter than a window have no runs.
    """
    count = len(data) - WIDTH + 1
    if count < 1:
        return (*(np.empty(0, np.int64) for _ in range(4)), np.empty(0, bool))
    hashes = Hashes(data)
    short = hashes.all(GRAM)
    names = extremes(short, np.minimum)
    starts = np.append(0, np.flatnonzero(np.diff(names)) + 1)
    counts = np.diff(np.append(starts, count))

    # equal windows of a run hold its name at two places; of the strings that name windows, two such places are neighbours
    naming = np.flatnonzero(extremes(np.pad(names, SPAN - 1), np.maximum) == short)
    pairs = np.flatnonzero(short[naming[1:]] == short[naming[:-1]])
    ends = np.append(naming[pairs + 1], len(data))
    again = ends[np.searchsorted(naming[pairs], starts)] < starts + counts + SPAN - 1
    return names[starts].view(np.int64), hashes.of(starts, starts + counts + WIDTH - 1, starts).view(np.int64), starts, counts, again


def mapped(rows: DataFrame, schema: T.StructType, text: int, read) -> DataFrame:
    """Apply ``read`` to the rows of each part of bounded size; it gives lists of arrays by column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield read(part)

    return rows.mapInArrow(run, schema)


def exploded(part: pa.RecordBatch, found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """The arrays found for each row, one below the other, beside the row's first column."""
    rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
    return pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *(pa.array(np.concatenate(x)) for x in zip(*found))], names=names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text every byte of a ``WIDTH``-byte string that also starts earlier.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8 bytes; null counts as empty.  Earlier means in a smaller ``doc_id``, or in
    the same text with an earlier start, as the texts are given.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the number
    of removed stretches, and ``kept``, the remaining bytes.  Rows repeated with id and text are one document; different texts need
    different ids.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    own = docs.schema["doc_id"]
    long = lambda *names: T.StructType([own, *(T.StructField(name, T.LongType()) for name in names)])

    run_names = ["doc_id", "name", "run", "start", "windows", "again"]
    found = mapped(docs, long(*run_names[1:5]).add("again", T.BooleanType()), 1, lambda part: exploded(part, [runs(x) for x in part.column(1).to_pylist()], run_names))
    named = Window.partitionBy("name")
    found = found.withColumns({
        "place": F.rank().over(Window.partitionBy("name", "run").orderBy("doc_id", "start")),
        "several": F.min("run").over(named) != F.max("run").over(named),
    })
    found = stored(found.where(F.expr("place > 1 or several or again")), "repeated_runs")

    # different runs of one name: their first occurrences are compared window by window
    open_runs = found.where("place = 1 and several").groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("runs"))
    window_names = ["doc_id", "window", "start"]

    def windows(part: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for data, listed in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
            starts = np.concatenate([np.arange(x["start"], x["start"] + x["windows"]) for x in listed])
            starts = starts[starts <= len(data) - WIDTH]
            out.append((Hashes(data).of(starts, starts + WIDTH, starts).view(np.int64), starts))
        return exploded(part, out, window_names)

    single = mapped(docs.join(open_runs, "doc_id"), long(*window_names[1:]), 1, windows)
    single = single.withColumn("place", F.rank().over(Window.partitionBy("window").orderBy("doc_id", "start")))
    # a run that has its name for itself can only repeat itself; its windows are compared where the text is cut
    whole = found.where("place > 1 or not several").select("doc_id", "start", "windows", F.expr("place = 1").alias("within"))
    spans = whole.unionByName(single.where("place > 1").select("doc_id", "start", F.lit(1).cast("long").alias("windows"), F.lit(False).alias("within")))
    spans = stored(spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows", "within")).alias("spans")), "repeated_spans")

    kept_names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for data, listed in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
            edges = np.zeros(len(data) + 1, np.int64)
            hashes = Hashes(data) if any(span["within"] for span in listed or ()) else None
            for span in listed or ():
                if span["within"]:
                    at = np.arange(span["start"], span["start"] + span["windows"])
                    at = np.delete(at, np.unique(hashes.of(at, at + WIDTH, at), return_index=True)[1])
                    edges[at] += 1
                    edges[at + WIDTH] -= 1
                    continue
                edges[span["start"]] += 1
                edges[min(len(data), span["start"] + span["windows"] + WIDTH - 1)] -= 1
            removed = np.cumsum(edges[:-1]) > 0
            stretches = np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)
            out.append((len(data), int(removed.sum()), stretches, np.frombuffer(data, np.uint8)[~removed].tobytes()))
        columns = [pa.array([x[i] for x in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        return pa.RecordBatch.from_arrays([part.column(0), *columns], names=kept_names)

    schema = long(*kept_names[1:4]).add("kept", T.BinaryType())
    return mapped(docs.join(spans, "doc_id", "left"), schema, 1, cut)


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What of each document is left once earlier passages are removed."""
    kept = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
