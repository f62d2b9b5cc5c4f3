"""From raw documents to token ids: toxic texts, copies, near copies and benchmark leaks go.

Every stage takes ``(spark, docs, sf_dir)`` and works on all rows that the stage before it kept.  Stages decide by
``doc_id``: what holds for one row holds for all rows of its id, and rows without an id are only removed
for toxicity.  Null texts count as empty.  Empty tables pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import decontamination, exact_dedup, sentencepiece, similarity_join, toxicity
from tidewatch.llm.store import sized, stored


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(sized(stored(ids.select("doc_id").distinct(), "removed")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that a classifier trained on the labels scores below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(docs.where(~toxicity.held_out()), labels.where(~toxicity.held_out()))
    names = [f"column_{i}" for i in range(len(docs.columns))]  # so that no column clashes with the score
    scored = toxicity.score_texts(docs.toDF(*names), model, names[docs.columns.index("text")])
    return scored.where("score < 0.5").select(names).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of texts that are equal apart from white space, and one of each repeated id."""
    groups = stored(exact_dedup.exact_groups(docs), "copies")
    docs = without(docs, groups.where("not kept"))
    repeated = stored(groups.where("kept").groupBy("doc_id").count().where("count > 1 and doc_id is not null"), "repeated")
    if repeated.isEmpty():
        return docs
    once = docs.join(sized(repeated.select("doc_id")), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return without(docs, repeated).unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without(docs, similarity_join.similar_groups(docs).where("doc_id != component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return without(docs, decontamination.contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and their decoded text in place of the raw text."""
    return sentencepiece.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece.MODEL)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
