"""Licence scans: passages of documents that say under which licence they are.

Texts are normalised to small words and compared with licence templates by the Dice coefficient over distinct word bigrams.  A
coefficient of ``s`` needs between ``s / (2 - s)`` and ``(2 - s) / s`` times as many bigrams as the template has, and the lower bound's share of the
template's own ones.  So some of the template's rarest bigrams lie in every such passage.  Where enough of them stand in a text about as
they do in the template, the passage there is compared in full, wherever lines end.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.store import sized, stored

#: Common licence notices and licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
        "express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
        '"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR '
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
#: Full texts and further notices.
TEMPLATES += [(x["license"], x["text"]) for x in json.loads(Path(__file__).with_name("license_texts.json").read_text("utf-8"))]

SIMILARITY = 0.75


def words(text: Column) -> Column:
    """Runs of letters and digits, in small letters."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def bigrams(listed: Column) -> Column:
    """Hashes of the pairs of adjacent words."""
    last = F.greatest(F.size(listed) - 1, F.lit(0))
    return F.zip_with(F.slice(listed, 1, last), F.slice(listed, 2, last), lambda x, y: F.xxhash64(x, y))


def rare_bigrams(known: DataFrame, similarity: float) -> DataFrame:
    """The rarest bigrams of each template, of which any similar passage has ``need`` at least, with their places in it."""
    placed = known.select("template", "length", "size", F.posexplode("pairs").alias("place", "bigram"))
    placed = placed.groupBy("template", "length", "size", "bigram").agg(F.min("place").alias("place"))
    placed = placed.withColumn("holders", F.count("*").over(Window.partitionBy("bigram")))
    placed = placed.withColumn("rank", F.row_number().over(Window.partitionBy("template").orderBy("holders", "bigram")))
    need = F.ceil(F.col("size") / 10)
    other = F.floor(F.col("size") * (1 - similarity / (2 - similarity)))
    return placed.withColumn("need", need).where(F.col("rank") <= need + other).select("template", "length", "bigram", "place", "need")


def likely_spans(texts: DataFrame, rare: DataFrame) -> DataFrame:
    """Spans of words of each document that may be like a template.

    A bigram found tells where its template would start.  Starts are counted in overlapping ranges as long as the template.  Each
    range with enough bigrams gives the most frequent start, and the span of all starts.
    """
    hits = texts.select("doc_id", F.posexplode(bigrams(F.col("words"))).alias("at", "bigram")).join(F.broadcast(rare), "bigram")
    hits = hits.withColumn("start", F.col("at") - F.col("place"))
    part = F.floor(2 * F.col("start") / F.col("length"))
    parts = hits.withColumn("part", F.explode(F.array(part, part + 1))).groupBy("doc_id", "template", "length", "need", "part").agg(
        F.count_distinct("bigram").alias("found"), F.mode("start", True).alias("usual"), F.min("start").alias("least"), F.max("start").alias("greatest"))
    spans = F.array(F.struct(F.col("usual").alias("start"), "length"), F.struct(F.col("least").alias("start"), (F.col("greatest") - F.col("least") + F.col("length")).alias("length")))
    found = parts.where("found >= need").select("doc_id", "template", F.explode(spans).alias("span"))
    return found.groupBy("doc_id").agg(F.collect_set(F.struct("template", "span.start", "span.length")).alias("spans"))


def license_matches(docs: DataFrame, templates: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Licences named in ``docs`` (``doc_id``, ``text``) after ``templates`` (``license``, ``text``), a table that fits one task.

    Returns, per document and licence, ``doc_id``, ``license``, the best ``similarity`` and the ``passage`` that has it, as normalised words; of equally
    similar ones the first in the text.  Where passages for several licences share their middle, the one with the most bigrams in common counts, then the
    more similar, then the first licence by name.  Null and empty texts and those of one word match nothing.  Repeated rows are
    one document; rows without an id are left out; other columns are ignored.
    """
    known = templates.select("license", words(F.col("text")).alias("words")).where(F.size("words") > 1).distinct()
    known = known.select("license", F.xxhash64("license", "words").alias("template"), F.size("words").alias("length"), bigrams(F.col("words")).alias("pairs"))
    known = stored(known.withColumn("own", F.array_distinct("pairs")).withColumn("size", F.size("own")), "license_templates")

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", words(F.col("text")).alias("words"))
    spans = stored(likely_spans(texts, rare_bigrams(known, similarity)), "license_spans")

    found = texts.join(sized(spans), "doc_id").select("doc_id", "words", F.explode("spans").alias("span"))
    start, end = F.greatest(F.col("span.start"), F.lit(0)), F.least(F.col("span.start") + F.col("span.length"), F.size("words"))
    found = found.select("doc_id", "span.template", start.alias("start"), end.alias("end"), F.slice("words", start + 1, F.greatest(end - start, F.lit(0))).alias("words"))
    found = found.withColumn("pairs", F.array_distinct(bigrams(F.col("words")))).withColumn("n", F.size("pairs"))
    found = found.join(F.broadcast(known.select("license", "template", "own", "size")), "template")
    found = found.where(F.col("n").between(F.col("size") * similarity / (2 - similarity), F.col("size") * (2 - similarity) / similarity))
    found = found.withColumn("common", F.size(F.array_intersect("pairs", "own")))
    found = found.withColumn("similarity", 2 * F.col("common") / (F.col("n") + F.col("size"))).where(F.col("similarity") >= similarity)

    # passages that share their middle are one statement
    quarter = (F.col("end") - F.col("start")) / 4
    found = found.select("doc_id", "license", "similarity", "common", "start", F.array_join("words", " ").alias("passage"),
                         (F.col("start") + quarter).alias("low"), (F.col("end") - quarter).alias("high"))
    ordered = Window.partitionBy("doc_id").orderBy("low", "high")
    apart = F.coalesce(F.col("low") >= F.max("high").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    found = found.withColumn("apart", apart.cast("int")).withColumn("statement", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    rank = F.struct((-F.col("common")).alias("common"), (-F.col("similarity")).alias("order"), "license", "start", "passage", "similarity")
    found = found.groupBy("doc_id", "statement").agg(F.min(rank).alias("best")).select("doc_id", "best.*")
    first = F.min(F.struct("order", "start", "passage", "similarity")).alias("first")
    return found.groupBy("doc_id", "license").agg(first).select("doc_id", "license", "first.similarity", "first.passage")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that states a known licence."""
    templates = spark.createDataFrame(TEMPLATES, "license string, text string")
    return license_matches(spark.read.parquet(f"{root}/documents.parquet"), templates)
