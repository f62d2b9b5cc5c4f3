"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic examples are labelled; everything else, toxic or not, is unlabelled text.
A linear model over words and word beginnings is trained with a risk estimator that corrects for
the share of toxic texts among the unlabelled ones, and keeps the estimated risk on
non-toxic texts from falling below zero.  Training runs on a bounded sample; scoring reads every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.arrow import slices, tidied
from tidewatch.session import ship_package

WORD = re.compile(r"[^\W\d_]+")

#: Lengths of the word beginnings that are features beside whole words.
BEGINNINGS = (3, 4, 5)

#: Words whose weights a task remembers.
KNOWN_WORDS = 100_000


@dataclass(frozen=True)
class Training:
    """Bounds and settings of the fit."""

    positives: int = 2_000
    unlabelled: int = 6_000
    features: int = 4_096
    steps: int = 300
    rate: float = 0.05
    decay: float = 2e-4
    seed: int = 7


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def word_features(word: str) -> list[str]:
    return [word, *[f"{word[:n]}*" for n in BEGINNINGS if len(word) > n]]


class ToxicityModel:
    """Linear scores: a bias and a weight for each feature of each distinct word."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias, self.known = weights, bias, {}

    def score(self, text: str | None) -> float:
        words, known = distinct_words(text), self.known
        if not words <= known.keys():
            if len(known) > KNOWN_WORDS:
                known.clear()
            for word in [word for word in words if word not in known]:
                known[word] = sum(self.weights.get(feature, 0.0) for feature in word_features(word))
        # sorted, so that a score doesn't depend on the order of a set
        total = self.bias + sum(sorted(filter(None, map(known.__getitem__, words))))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def select_features(positive: list[list[str]], unlabelled: list[list[str]], most: int, features_of: Callable[[str], list[str]] = word_features) -> list[str]:
    """Features that mark positive texts more often than chance explains.

    If a feature had nothing to do with toxicity, each text that has it would be a positive one with
    the same chance.  The Chernoff bound on the count seen has to beat the number of features tried.
    """
    inside, outside = Counter(), Counter()
    for counts, texts in ((inside, positive), (outside, unlabelled)):
        for words in texts:
            counts.update({f for word in words for f in features_of(word) if counts is inside or f in inside})
    chance = len(positive) / (len(positive) + len(unlabelled))

    def evidence(feature: str) -> float:
        seen = inside[feature] + outside[feature]
        share = inside[feature] / seen
        if share <= chance:
            return 0.0
        other = (1 - share) * np.log((1 - share) / (1 - chance)) if share < 1 else 0.0
        return seen * (share * np.log(share / chance) + other)

    found = sorted((-evidence(feature), feature) for feature in inside)
    return [feature for negative, feature in found[:most] if -negative > np.log(len(inside))]


def fit(positive: list[list[str]], unlabelled: list[list[str]], prior: float, settings: Training) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk.

    The loss is the bounded sigmoid loss: a few texts with many toxic words would otherwise
    outweigh all others in the corrected risk.
    """
    if not positive or not unlabelled:
        return ToxicityModel({}, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    features_of = lru_cache(100_000)(word_features)  # the texts share most of their words
    features = select_features(positive, unlabelled, settings.features, features_of)
    number = {feature: i for i, feature in enumerate(features)}

    def matrix(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, int]:
        pairs = [(i, number[f]) for i, words in enumerate(texts) for word in words for f in features_of(word) if f in number]
        rows, columns = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return rows, columns, len(texts)

    def outputs(data, weights, bias):
        rows, columns, size = data
        return bias + np.bincount(rows, weights[columns], size)

    def gradient(data, slope):
        rows, columns, size = data
        return np.append(np.bincount(columns, slope[rows], len(features)), slope.sum()) / size

    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    p, u = matrix(positive), matrix(unlabelled)
    theta = np.append(np.zeros(len(features)), np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, settings.steps + 1):
        at_p, at_u = outputs(p, theta[:-1], theta[-1]), outputs(u, theta[:-1], theta[-1])
        # risk on non-toxic texts: that of all unlabelled ones less the toxic share of it
        negative_risk = sigmoid(at_u).mean() - prior * sigmoid(at_p).mean()
        steep_p, steep_u = (sigmoid(x) * (1 - sigmoid(x)) for x in (at_p, at_u))
        slope = gradient(u, steep_u) - prior * gradient(p, steep_p)
        slope = slope - prior * gradient(p, steep_p) if negative_risk >= 0 else -slope
        slope[:-1] += settings.decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        theta = theta - settings.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(features, theta[:-1].tolist())), float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, settings: Training = Training(), prior: float | None = None) -> ToxicityModel:
    """Fit a model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Labels of 1 are the positive examples; all other texts count as unlabelled.  ``prior`` is the share
    of toxic texts, by default that among the labelled rows.  At most ``settings.positives`` and
    ``settings.unlabelled`` texts, chosen by a hash of their ids, are read in full.  Null ids and null labels are
    ignored; of an id labelled twice the higher label counts.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = labels.where("toxic = 1").select("doc_id")

    def sample(chosen: DataFrame, most: int) -> list[list[str]]:
        ids = chosen.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id").limit(most)
        words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
        rows = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("doc_id", F.concat_ws(" ", words).alias("words"))
        # texts share most of their words, so each word is kept once
        return [[intern(word) for word in row.words.split()] for row in rows.orderBy("doc_id", "words").collect()]

    return fit(sample(toxic, settings.positives), sample(docs.join(toxic, "doc_id", "left_anti"), settings.unlabelled), prior, settings)


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row, for the whole text; null counts as empty.

    All rows and columns are kept; an input column named ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    at = docs.columns.index(text_col)
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*sent.value)
        for batch in batches:
            for part in slices(batch, at):
                scores = pa.array([float(own.score(text)) for text in part.column(at).to_pylist()], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], names=[*part.schema.names, "score"])

    return docs.mapInArrow(tidied(score), T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """One id in five is kept from training, to measure the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model that never sees the held-out labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
