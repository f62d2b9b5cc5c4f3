"""Exact duplicate removal with a separate path for heavy hitters.

A frequent-items sketch (Misra-Gries) finds digests that may be frequent.  Their groups are
resolved by one partial aggregate, and the winners, at most ``tracked`` rows, are broadcast,
so rows of hot groups never meet in a shuffle.  All other rows are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.store import stored

#: White space that does not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Digests that the sketch follows; bounds the broadcast table. A digest with more than about
#: 4 / TRACKED of all rows is always found.
TRACKED = 4096


def squeezed(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def winners(rows: DataFrame) -> DataFrame:
    """Per digest, the id of the row that stays and the number of rows."""
    best = F.max(F.struct("n_points", (-F.col("id")).alias("rank"), "id"))
    return rows.groupBy("digest").agg(best["id"].alias("keep_id"), F.count("*").alias("group_size"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tracked: int = TRACKED) -> DataFrame:
    """Group texts that are equal apart from white space, and name the row of each group that stays.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  The longest original text stays, then the smallest id.  Null texts count
    as empty, and all empty texts are one group.  Rows repeated with the same id and text are
    counted each and share their fate.  A null id ranks after all others of equal length.  Other columns of ``docs`` are ignored.  An empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(F.sha2(squeezed(F.col(text_col)).cast("binary"), 256)).alias("digest"),
            F.coalesce(F.char_length(text_col), F.lit(0)).alias("n_points"),
        ),
        "exact_groups",
    )
    # the sketch follows 64-bit hashes of digests; groups are always resolved by whole digests
    rows = rows.withColumn("short", F.xxhash64("digest"))
    frequent = (
        rows.select(F.expr(f"approx_top_k(short, {tracked // 4}, {tracked})").alias("top"))
        .select(F.explode("top").alias("top"))
        .where("top.count > 1")
        .select(F.col("top.item").alias("short"))
    )
    hot = stored(winners(rows.join(F.broadcast(frequent), "short", "left_semi")), "hot_winners")
    cold = rows.join(F.broadcast(hot), "digest", "left_anti")
    resolved = rows.join(F.broadcast(hot), "digest").unionByName(cold.join(winners(cold), "digest"))
    return resolved.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_groups(spark.read.parquet(f"{root}/documents.parquet"))
