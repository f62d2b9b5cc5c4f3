"""Removal of word sequences that an earlier document holds, found by full-text indexes over shards of the corpus.

A sequence of ``WIDTH`` words is named by the least hash of the short strings of words in it, so equal sequences share a name, and
neighbouring ones with the same name form a passage.  Passages whose name occurs in one document only cannot repeat and drop out.  The
others are sharded by name.  Each shard indexes its distinct passages, streams them through backward search, and reports, for every
stretch that matches over the whole width, the first document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.arrow import slices, whole_groups
from tidewatch.llm.fm_index import FmIndex
from tidewatch.llm.shingles import mixed, shingle_hashes, word_hashes
from tidewatch.llm.store import sized, stored
from tidewatch.session import ship_package

#: Words of a repeated sequence at least, and of the short strings that name it.
WIDTH, GRAM = 13, 5

#: Bytes of word hashes that a shard indexes at a time, and distinct passages of a name beyond which they are dealt out by sequence.
SHARD_BYTES, CROWD = 8 << 20, 20_000

#: A random number for each byte, capital letters included, and the factor between the places of a passage.
BYTES = np.random.default_rng(1913).integers(1, 2**63, 256, dtype=np.uint64)
STEP = 0x9E3779B97F4A7C15


def passages(words: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
    """Text, name, hash, start and number of sequences of each passage; ``words`` are hashes and ``text`` numbers their texts."""
    whole = np.flatnonzero(text[WIDTH - 1 :] == text[: max(0, len(text) - WIDTH + 1)])
    if not len(whole):
        return {name: np.empty(0, np.int64) for name in ("text", "name", "run", "start", "windows")}
    grams, in_text = shingle_hashes(words, text, GRAM, short=False)
    # texts with fewer words than a short string have none; the others lose GRAM - 1 places each
    lengths, kept = np.bincount(text), np.bincount(in_text, minlength=int(text[-1]) + 1)
    before = np.concatenate([[0], np.cumsum(lengths - kept)])
    span, size, least = WIDTH - GRAM + 1, 1, grams
    while size * 2 <= span:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    at = whole - before[text[whole]]
    names = np.minimum(least[at], least[at + span - size])

    first = np.flatnonzero(np.append(True, (np.diff(names) != 0) | (np.diff(text[whole]) != 0)))
    start, windows = whole[first], np.diff(np.append(first, len(whole)))
    factors = [np.cumprod(np.append(np.uint64(1), np.full(len(words), x, np.uint64))) for x in (STEP, pow(STEP, -1, 2**64))]
    sums = np.append(np.uint64(0), np.cumsum(words * factors[0][:-1]))
    run = mixed((sums[start + windows + WIDTH - 1] - sums[start]) * factors[1][start])
    begins = np.concatenate([[0], np.cumsum(lengths)])
    return {"text": text[start], "name": names[first].view(np.int64), "run": run.view(np.int64), "start": start - begins[text[start]], "windows": windows}


def search(shard: pa.RecordBatch) -> pa.RecordBatch:
    """For each stretch of sequences of each passage, the first document that holds them.

    Stretches that only their own document holds are left out.
    """
    sizes = pc.binary_length(shard["words"]).to_numpy() // 8
    ids = np.unique(np.frombuffer(b"".join(shard["words"].to_pylist()), np.uint64), return_inverse=True)[1] + 1
    symbols = np.insert(ids, np.cumsum(sizes), 0)
    passage = np.repeat(np.arange(len(sizes)), sizes + 1)
    docs = pc.unique(shard["doc_id"]).sort()
    own = pc.index_in(shard["doc_id"], docs).to_numpy()

    index = FmIndex(symbols)
    ends = np.cumsum(sizes + 1)
    starts = np.flatnonzero(np.arange(len(symbols)) + WIDTH < ends[passage])
    first = own[passage[starts]]
    # backward from the last word; a sequence that occurs at one place is held by its own document only
    active, last = np.arange(len(starts)), symbols[starts + WIDTH - 1]
    low, high = index.starts[last], index.starts[last + 1]
    for back in range(WIDTH - 2, -1, -1):
        several = high - low > 1
        active, low, high = active[several], low[several], high[several]
        low, high = index.extend(symbols[starts[active] + back], low, high)
    if len(active):
        low, at, same = np.unique(low, return_index=True, return_inverse=True)
        holders = np.append(own[passage[index.order]], 0)
        first[active] = np.minimum.reduceat(holders, np.stack([low, high[at]], axis=1).ravel())[::2][same]

    at = passage[starts]
    cuts = np.flatnonzero(np.append(True, (np.diff(at) != 0) | (np.diff(first) != 0))) if len(at) else at
    windows, at, first = np.diff(np.append(cuts, len(starts))), at[cuts], first[cuts]
    told = shard["copied"].to_numpy(zero_copy_only=False)[at] | (first != own[at])
    offset = starts[cuts] - (ends - sizes - 1)[at]
    columns = [shard[x].take(pa.array(at[told])) for x in ("name", "run")]
    columns += [pa.array((offset + shard["offset"].to_numpy()[at])[told]), pa.array(windows[told]), docs.take(pa.array(first[told]))]
    return pa.RecordBatch.from_arrays(columns, names=["name", "run", "offset", "windows", "first"])


def earlier_stretches(docs: DataFrame, shard_bytes: int, crowd: int) -> DataFrame:
    """``doc_id``, ``start`` and ``windows`` of every stretch of sequences that a document with a smaller id holds too."""
    own = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    schema = lambda **kinds: T.StructType([own, *(T.StructField(name, kind) for name, kind in kinds.items())])
    whole = T.LongType()

    def found(columns: list[str]) -> DataFrame:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1):
                    runs = passages(*word_hashes(part.column(1), BYTES))
                    ids = part.column(0).take(pa.array(runs["text"]))
                    yield pa.RecordBatch.from_arrays([ids, *(pa.array(runs[x]) for x in columns)], names=["doc_id", *columns])

        return docs.where("doc_id is not null").mapInArrow(read, schema(**dict.fromkeys(columns, whole)))

    names = found(["name"]).groupBy("name").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
    names = stored(names.where("least < greatest").select("name"), "repeated_names")
    runs = stored(found(["name", "run", "start", "windows"]).join(sized(names), "name", "left_semi"), "repeated_runs")

    distinct = runs.groupBy("name", "run").agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("at"), (F.min("doc_id") < F.max("doc_id")).alias("copied"))
    distinct = stored(distinct, "distinct_passages")
    crowded = stored(distinct.groupBy("name").count().where(F.col("count") > crowd).select("name", F.lit(True).alias("crowded")), "crowded_names")
    wanted = distinct.join(sized(crowded), "name", "left").groupBy("at.doc_id").agg(
        F.collect_list(F.struct("at.start", "at.windows", "name", "run", "copied", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "key", "name", "run", "offset", "copied", "words"]
        for part in (part for batch in batches for part in slices(batch, 1)):
            words, text = word_hashes(part.column(1), BYTES)
            begins = np.searchsorted(text, np.arange(part.num_rows))
            rows = []
            for doc_id, begin, listed in zip(part.column(0).to_pylist(), begins, part.column(2).to_pylist()):
                for x in listed:
                    start = begin + x["start"]
                    if not x["crowded"]:
                        rows.append((doc_id, x["name"], x["name"], x["run"], 0, x["copied"], words[start : start + x["windows"] + WIDTH - 1].tobytes()))
                        continue
                    for i in range(x["windows"]):
                        sequence = words[start + i : start + i + WIDTH]
                        key = int(mixed(np.bitwise_xor.reduce(mixed(sequence + np.arange(WIDTH, dtype=np.uint64)), keepdims=True)).view(np.int64)[0])
                        rows.append((doc_id, key, x["name"], x["run"], i, x["copied"], sequence.tobytes()))
            if rows:
                kinds = [part.column(0).type, *[pa.int64()] * 4, pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    texts = docs.join(wanted, "doc_id").mapInArrow(
        cut_out, schema(key=whole, name=whole, run=whole, offset=whole, copied=T.BooleanType(), words=T.BinaryType()))
    reports = texts.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: map(search, whole_groups(batches, "key", shard_bytes)),
        T.StructType([*(T.StructField(x, whole) for x in ("name", "run", "offset", "windows")), T.StructField("first", own.dataType)]))
    reports = stored(reports, "matches")
    matches = runs.drop("windows").join(reports, ["name", "run"]).where("first < doc_id")
    return matches.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "windows")


def without_earlier_words(docs: DataFrame, shard_bytes: int = SHARD_BYTES, crowd: int = CROWD) -> DataFrame:
    """Remove from each text every word of a ``WIDTH``-word sequence that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``.  Words are runs of characters other than ASCII white space, compared as they are; a null text has none.  Sequences
    are judged on the texts as given.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by single spaces, for
    each row.  Rows repeated with id and text share their result; different texts need different ids.  Rows without an id lose nothing
    and take nothing from others.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    stretches = earlier_stretches(docs, shard_bytes, crowd)
    stretches = stored(stretches.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("stretches")), "earlier_words")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 1)):
            rows = []
            for text, listed in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                words = text.encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                for x in listed or ():
                    edges[x["start"]] += 1
                    edges[x["start"] + x["windows"] + WIDTH - 1] -= 1
                left = np.cumsum(edges[:-1]) == 0
                rows.append((len(words), len(words) - int(left.sum()), b" ".join(compress(words, left.tolist())).decode()))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    return docs.join(stretches, "doc_id", "left").mapInArrow(cut, schema)


def unrepeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What of each document is left once the words of earlier documents are removed."""
    kept = without_earlier_words(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
