"""Cost analytics: billing roll-up, vendor cost payloads, budgets, spikes and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.common import as_of_ts, utc_day

_USAGE_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("line_items", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("cost", T.StructType([T.StructField("amount", T.DoubleType())])),
    ]))),
])))])
_INVOICE_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("day", T.StringType()),
])))])


def billing_rollup(billing: DataFrame) -> DataFrame:
    """Daily USD cost, usage and unit per billed service (identical rows once, cost > 0,
    rows without a usable conversion rate skipped; credits not applied)."""
    b = billing.dropDuplicates().filter((F.col("cost") > 0) & (F.col("currency_conversion_rate") != 0))
    return b.groupBy(utc_day("usage_start_time").alias("day"), F.col("service.description").alias("service")).agg(
        F.sum(F.col("cost") / F.col("currency_conversion_rate")).alias("cost_usd"),
        F.sum("usage.amount").alias("usage_amount"),
        F.max("usage.unit").alias("unit"),
    )


def cost_by_project(billing: DataFrame) -> DataFrame:
    """Daily USD cost per billing project and service, before and after credits.

    Identical rows count once; rows without a usable conversion rate are skipped.  Refunds and zero costs count."""
    b = billing.dropDuplicates().filter(F.col("currency_conversion_rate") != 0)
    credits = F.aggregate("credits", F.lit(0.0), lambda total, credit: total + F.coalesce(credit["amount"], F.lit(0.0)))
    usd = lambda amount: F.sum(F.coalesce(amount, F.lit(0.0)) / F.col("currency_conversion_rate"))
    return b.groupBy(
        utc_day("usage_start_time").alias("day"), F.col("project.id").alias("project_id"), F.col("service.description").alias("service")
    ).agg(usd(F.col("cost")).alias("cost_usd"), usd(credits).alias("credits_usd")).withColumn("net_usd", F.col("cost_usd") + F.col("credits_usd"))


def unify_vendor_costs(payloads: DataFrame) -> DataFrame:
    """Vendor cost payloads of several shapes as one daily cost table.

    Non-positive amounts are dropped except credit totals; when several polls report
    one (provider, resource, day) the newest poll wins, then the larger amount.
    """
    p = payloads.filter((F.col("http_status") == 200) & F.json_object_keys("body").isNotNull())
    usage = p.filter(F.col("format") == "usage_cost").select(
        "provider", "fetched_at", F.explode(F.from_json("body", _USAGE_SCHEMA)["data"]).alias("d")
    ).select("provider", "fetched_at", F.col("d.date").alias("day_txt"), F.explode("d.line_items").alias("li")).select(
        "provider", "fetched_at", F.col("li.name").alias("resource"), F.try_to_date(F.col("day_txt")).alias("day"),
        F.col("li.cost.amount").alias("amount"), F.lit(False).alias("credit"))
    invoice = p.filter(F.col("format") == "invoice_lines").select(
        "provider", "fetched_at", F.explode(F.from_json("body", _INVOICE_SCHEMA)["results"]).alias("r")
    ).select("provider", "fetched_at", F.col("r.service").alias("resource"), F.try_to_date(F.col("r.day")).alias("day"),
             F.regexp_replace(F.col("r.amount"), ",", "").try_cast("double").alias("amount"), F.lit(False).alias("credit"))
    credit = p.filter(F.col("format") == "credit_balance").select(
        "provider", "fetched_at", F.lit("*").alias("resource"), utc_day("fetched_at").alias("day"),
        F.get_json_object("body", "$.credits_used_today").try_cast("double").alias("amount"), F.lit(True).alias("credit"))
    rows = usage.unionByName(invoice).unionByName(credit).filter(
        F.col("amount").isNotNull() & F.col("day").isNotNull() & F.col("resource").isNotNull()
        & (F.col("credit") | (F.col("amount") > 0)))
    best = rows.groupBy(F.col("provider").alias("source"), "resource", "day").agg(
        F.max(F.struct("fetched_at", "amount")).alias("w"))
    return best.select("source", "resource", "day", F.col("w.amount").alias("cost_usd"))


#: Monthly budgets in USD by (source, resource); '*' covers a whole source.
DEFAULT_BUDGETS = [
    ("cloud", "*", 5000.0),
    ("cloud", "Model API", 500.0),
    ("acme_llm", "*", 300.0),
    ("scraperhub", "*", 200.0),
    ("mailrelay", "*", 0.0),
]


def budget_projection(daily: DataFrame, budgets: DataFrame) -> DataFrame:
    """Attach each daily cost row's budget and project the month: as coded (one day
    scaled to the month) and month to date.  Budgets are a small configuration table."""
    b = budgets
    exact = b.select("source", "resource", F.col("budget_usd").alias("b_exact"))
    star = b.filter(F.col("resource") == "*").select("source", F.col("budget_usd").alias("b_star"))
    j = daily.join(exact, ["source", "resource"], "left").join(star, "source", "left")
    budget = F.when(F.coalesce(F.col("b_exact"), F.lit(0.0)) != 0, F.col("b_exact")).otherwise(F.col("b_star"))
    month = F.trunc("day", "month")
    w = Window.partitionBy("source", "resource", month).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("budget_usd", budget).withColumn("mtd_cost", F.sum("cost_usd").over(w))
    D = F.dayofmonth(F.last_day("day"))
    d = F.dayofmonth("day")
    usable = F.coalesce(F.col("budget_usd"), F.lit(0.0)) != 0

    def pct(c):
        # Decimal arithmetic, so a value such as 31.875 rounds half up as written.
        exact = c.cast("decimal(38,12)") * D * 100 / (d * F.col("budget_usd").cast("decimal(38,12)"))
        return F.when(usable, F.round(exact, 2).cast("double"))

    return j.select("source", "resource", "day", "cost_usd", "budget_usd", "mtd_cost",
                    pct(F.col("cost_usd")).alias("pct_as_coded"), pct(F.col("mtd_cost")).alias("pct_mtd"))


def cost_spike(projected: DataFrame, min_cost: float = 5.0, factor: float = 2.0, days: int = 30) -> DataFrame:
    """Days whose cost exceeds ``min_cost`` and ``factor`` times the mean of the rows of
    the previous ``days`` days (missing days are absent, not zero)."""
    w = Window.partitionBy("source", "resource").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    j = projected.withColumn("baseline_usd", F.avg("cost_usd").over(w))
    hit = (F.col("cost_usd") > min_cost) & F.col("baseline_usd").isNotNull() & (F.col("cost_usd") > factor * F.col("baseline_usd"))
    return j.filter(hit).select("source", "resource", "day", "cost_usd", "baseline_usd",
                                F.lit("cost_spike").alias("alert_type"), F.lit("warn").alias("severity"))


def budget_burn(projected: DataFrame, as_of, warn_pct: float = 70.0, critical_pct: float = 90.0) -> DataFrame:
    """Warn or escalate on the last full day before ``as_of`` when month-to-date
    spend projects near the budget (thresholds compare the rounded percentage)."""
    day = F.date_sub(F.to_date(as_of_ts(as_of)), 1)
    p = projected.filter(F.col("day") == day)
    sev = F.when(F.col("pct_mtd") >= critical_pct, "critical").when(F.col("pct_mtd") >= warn_pct, "warn")
    return p.filter(sev.isNotNull()).select("source", "resource", "pct_mtd", F.lit("budget_burn").alias("alert_type"), sev.alias("severity"))


def _weeks(daily: DataFrame, as_of) -> DataFrame:
    a = F.to_date(as_of_ts(as_of))
    this = (F.col("day") >= F.date_sub(a, 7)) & (F.col("day") < a)
    prior = (F.col("day") >= F.date_sub(a, 14)) & (F.col("day") < F.date_sub(a, 7))
    return daily.withColumns({"__this": this, "__prior": prior})


def weekly_cost_digest(projected: DataFrame, budgets: DataFrame, as_of) -> DataFrame:
    """Per source: this week's spend against last week's and the budget, plus a total."""
    d = _weeks(projected, as_of)
    per = d.groupBy("source").agg(
        F.coalesce(F.sum(F.when(F.col("__this"), F.col("cost_usd"))), F.lit(0.0)).alias("this_week"),
        F.coalesce(F.sum(F.when(F.col("__prior"), F.col("cost_usd"))), F.lit(0.0)).alias("prior_week"),
    ).filter(F.col("this_week") > 0)
    star = budgets.filter(F.col("resource") == "*").select("source", "budget_usd")
    per = per.join(star, "source", "left")
    total = per.agg(F.lit("TOTAL").alias("source"), F.coalesce(F.sum("this_week"), F.lit(0.0)).alias("this_week"),
                    F.coalesce(F.sum("prior_week"), F.lit(0.0)).alias("prior_week"), F.lit(None).cast("double").alias("budget_usd"))
    rows = per.unionByName(total)
    change = F.when(F.col("prior_week") == 0, F.lit(0.0)).otherwise(
        F.round((F.col("this_week") - F.col("prior_week")) * 100.0 / F.col("prior_week"), 1))
    rows = rows.withColumn("change_pct", change)
    trend = F.when(F.col("change_pct") > 5, "up").when(F.col("change_pct") < -5, "down").otherwise("flat")
    return rows.select("source", "this_week", "prior_week", "budget_usd", "change_pct", trend.alias("trend"),
                       (F.col("change_pct") > 20).alias("red"))


def top_costs(projected: DataFrame, as_of, limit: int = 50) -> DataFrame:
    """The ``limit`` costliest (source, resource) pairs of the last week."""
    d = _weeks(projected, as_of).filter(F.col("__this") | F.col("__prior"))
    per = d.groupBy("source", "resource").agg(
        F.coalesce(F.sum(F.when(F.col("__this"), F.col("cost_usd"))), F.lit(0.0)).alias("this_week"),
        F.coalesce(F.sum(F.when(F.col("__prior"), F.col("cost_usd"))), F.lit(0.0)).alias("prior_week"),
        F.max(F.when(F.col("__this"), F.col("budget_usd"))).alias("budget_usd"),
    )
    w = Window.orderBy(F.desc("this_week"), "source", "resource")
    top = per.orderBy(F.desc("this_week"), "source", "resource").limit(limit)
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "source", "resource", "this_week", "prior_week", "budget_usd")
