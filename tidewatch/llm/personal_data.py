"""Personal data in texts: known forms, and identifiers that their contexts give away.

Base patterns find e-mail addresses, IP addresses, card and phone numbers.  These are the seeds of a
bootstrap: the words before a seed are a lexical pattern, and other identifier-like tokens behind the same
words are its instances.  Patterns and instances form a graph.  Confidence passes from instances to patterns
and back for a few rounds, and tokens behind patterns of high confidence are reported as well.  All of it is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.store import sized, stored

# A match that fails inside a run of word characters would fail from each later start in the run too; looking behind
# keeps long runs from being tried once per character. Possessive repeats (++) keep long matches off the stack.
LOCAL = r"[A-Za-z0-9._%+-]"

#: Base patterns, by kind, in the order of the result.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: What a text must hold to be searched for a kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}

#: A word with a digit or an at sign, and the two words before it.
TOKEN = r"(?<![^\s])[^\s0-9@]*+[0-9@][^\s]*+"
CONTEXT = r"(?:^|\s)([^\s]+\s+[^\s]+)\s+$"

#: The kind of spans that contexts give away.
FOUND = "identifier"

#: Rounds of scoring; least confidence of a pattern; least number of different instances that it needs.
ROUNDS, CONFIDENCE, LEAST_INSTANCES = 3, 0.8, 5


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda x, i: x.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """Whether a match of the base pattern is kept."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        # leading zeros don't count, and more than three digits are over 255
        parts = F.transform(F.split(match, r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda x: (F.length(x) <= 3) & (F.substring(x, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(13, 19) & luhn(F.when(F.length(digits) <= 19, digits).otherwise("0"))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern as structs of start, end (in code points), value and up to 100 characters before."""
    # what lies between the matches gives their places
    matches = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("value"))
    first = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,value:string,before:string>>").alias("spans"))

    def add(found: Column, x: Column) -> Column:
        start = found["end"] + F.char_length(x["gap"])
        end = start + F.char_length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), F.right(x["gap"], F.lit(100)).alias("before"))
        return F.struct(end.alias("end"), F.array_append(found["spans"], span).alias("spans"))

    return F.aggregate(pairs, first, add)["spans"]


def base_spans(text: Column, kind: str) -> Column:
    """Leftmost matches of a kind that are valid, as structs of kind, start and end."""
    spans = F.filter(located(text, PATTERNS[kind]), lambda x: valid(kind, x["value"]))
    spans = F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return F.when(F.regexp_like(text, F.lit(HINTS[kind])), spans).otherwise(none)


def trusted_contexts(mentions: DataFrame) -> DataFrame:
    """Contexts that nearly always stand before personal data.

    ``mentions`` has ``context``, ``value`` and ``seed``, whether a base pattern found the value.  A context is as sure as its
    different values are on average, and a value that is no seed as its surest context.
    """
    edges = mentions.groupBy("context", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    wide = edges.groupBy("context").agg(F.count("*").alias("values")).where(F.col("values") >= LEAST_INSTANCES)
    edges = stored(edges.join(wide, "context"), "context_edges")
    scores = edges.select("context", "value", F.col("seed").alias("score"))
    for _ in range(ROUNDS):
        contexts = scores.groupBy("context").agg(F.avg("score").alias("sure"))
        values = edges.join(contexts, "context").groupBy("value").agg(F.greatest(F.max("seed"), F.max("sure")).alias("score"))
        scores = stored(edges.select("context", "value").join(values, "value"), "context_scores")
    return scores.groupBy("context").agg(F.avg("score").alias("sure")).where(F.col("sure") >= CONFIDENCE).select("context")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``base``, the spans of the base patterns by kind and start, and ``found``, further identifiers that
    their contexts give away, by start.  A span has ``kind``, ``start`` and ``end`` in code points, the end
    exclusive.  Null and empty texts have no spans.  Repeated rows are kept; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.when(F.regexp_like(text, F.lit("[0-9@]")), located(text, TOKEN))
    context = lambda x: F.lower(F.regexp_replace(F.regexp_extract(x["before"], CONTEXT, 1), r"\s+", " "))
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), F.concat(*[base_spans(text, kind) for kind in PATTERNS]).alias("base"), tokens.alias("tokens"))
    mention = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), context(x).alias("context"))
    rows = stored(rows.withColumn("tokens", F.filter(F.transform("tokens", mention), lambda x: x["context"] != "")), "personal_rows")

    seed = F.exists("base", lambda x: (x["start"] < F.col("token.end")) & (x["end"] > F.col("token.start")))
    mentions = rows.withColumn("token", F.explode("tokens")).select("row", "token.*", seed.alias("seed"))
    trusted = stored(trusted_contexts(mentions), "trusted_contexts")
    span = F.struct(F.lit(FOUND).alias("kind"), "start", "end")
    found = mentions.where("not seed").join(sized(trusted), "context").groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("found"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return rows.select("doc_id", "row", "base").join(found, "row", "left").select("doc_id", "base", F.coalesce("found", none).alias("found"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the counts of known kinds of personal data and all spans."""
    spans = personal_spans(spark.read.parquet(f"{root}/documents.parquet"))
    joined = lambda column: F.array_join(F.transform(column, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id", *map(count, PATTERNS), F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), joined(F.concat("base", "found")).alias("spans")
    )
