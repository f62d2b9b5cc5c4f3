"""URL filtering by given rules and by association rules mined from labelled URLs.

URLs with a known verdict are sets of tokens.  FP-growth finds combinations of tokens that go with blocking; those with
enough support and confidence, and no simpler rule that says the same, judge the URLs that no given rule
covers.  Rules are found through an inverted index on one token each.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.store import sized, stored

#: Given rules: host and path beginning, and whether such URLs are allowed.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]

#: Share of the labelled URLs that have a rule's tokens, and share of those that are blocked.
SUPPORT, CONFIDENCE = 0.005, 0.9

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in small letters, and path; both are empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def given_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule`` and ``verdict`` of the longest rule that fits each of the distinct ``urls`` (``host``, ``path``).

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule is looked up by every domain that a host belongs to.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    rules = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict", F.concat("host", "path").alias("rule"))
    found = urls.withColumn("domain", F.explode(domains)).join(sized(rules), "domain").where(F.startswith("path", "start"))
    best = F.max(F.struct(F.length("rule"), "rule", "verdict"))
    return found.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def url_tokens(host: Column, path: Column) -> Column:
    """Labels of the host, and words and numbers of the path by their place."""
    hosts = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.split(path, "/"), lambda x, i: F.concat(F.lit("path"), i.cast("string"), F.lit(":"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_distinct(F.filter(F.concat(hosts, steps), lambda x: ~F.endswith(x, F.lit(":"))))


def mined_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Token combinations (``tokens``) that go with blocking, from ``tokens`` and ``verdict`` of labelled URLs.

    The number of rules is bounded by ``support``.  A rule goes if a part of its tokens makes a rule already.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    rules = stored(rules.where(F.col("consequent")[0] == "verdict:block").select(F.array_sort("antecedent").alias("tokens")), "url_rules")
    part = rules.select(F.col("tokens").alias("part"), F.col("tokens")[0].alias("token"))
    wider = rules.withColumn("token", F.explode("tokens")).join(part, "token")
    wider = wider.where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
    return rules.join(wider.select("tokens").distinct(), "tokens", "left_anti")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` (``url``).

    The longest given rule decides; ``rule`` is null where none fits, and the verdict is then ``block`` if a mined rule
    fits and ``allow`` otherwise, also for null and malformed URLs.  Each distinct URL is judged once.
    Input columns with these names are replaced.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    urls = stored(pages.groupBy("host", "path").agg(F.count("*").alias("pages")), "urls")
    judged = urls.join(given_verdicts(urls, stored(rules, "given_rules")), ["host", "path"], "left")
    judged = stored(judged.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "judged_urls")
    mined = stored(mined_rules(judged.where("verdict is not null")), "mined_rules").select(F.col("tokens").alias("needed"), F.col("tokens")[0].alias("token"))
    open_urls = judged.where("verdict is null").withColumn("token", F.explode("tokens"))
    blocked = open_urls.join(sized(mined), "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    blocked = blocked.select("host", "path", F.lit("block").alias("mined")).distinct()
    verdicts = judged.join(blocked, ["host", "path"], "left").select("host", "path", "rule", F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict"))
    return pages.join(verdicts, ["host", "path"]).select(*pages.columns, "rule", "verdict")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which given rule."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
