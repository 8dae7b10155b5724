"""Signals for supervisors: wrong units, moved portfolios, missed reports, thin capital.

Each works on groups that are bounded by time, not by data: an insurer's months, its
quarters, or its amounts for one account.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.functions.accounts import BALANCE, INCOME, MONTH_COLUMNS
from premia.operators.series import SERIES_KEYS
from premia.plans import inputs
from premia.plans.filings import reporting_calendar
from premia.plans.panels import statement_series_of
from premia.sources.tables import read_capital_returns

RESERVE = "Total Technical Reserve"


def unit_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current filings most of whose amounts are off by one power of a thousand.

    A line is measured against the insurer's usual amount for its account, the median of
    all reports."""
    own = ["entity_id", "sector", "statement", "account"]
    amount = F.abs(F.element_at(F.array(*MONTH_COLUMNS), F.month("report_date")))
    # The digest tells different lines of a filing from repeated rows without moving all months.
    amounts = inputs.current_parts(spark, source_dir, lambda usable: usable.select(
        *own, "filing_id", "report_date", amount.alias("amount"),
        F.xxhash64("line_no", "submitted_at", F.array(*MONTH_COLUMNS)).alias("line")).where("amount > 0"))
    lines = amounts.distinct().drop("line")
    usual = F.median("amount").over(Window.partitionBy(*own))
    step = F.round(F.log(F.col("amount") / usual) / math.log(1000)).cast("int")
    filing = ["filing_id", "entity_id", "sector", "statement", "report_date"]
    return (lines.withColumn("step", step).groupBy(*filing, "step").agg(F.count(F.lit(1)).alias("matching"))
            .groupBy(*filing).agg(F.sum("matching").alias("lines"),
                                  F.max(F.struct("matching", "step")).alias("most"))
            .where("2 * most.matching > lines and most.step != 0")
            .select(*filing, "most.step", "most.matching", "lines"))


def _band(amount: Column, width: float) -> Column:
    return F.floor(F.log(amount) / width)


def portfolio_transfers(spark: SparkSession, source_dir: str, share: float = 0.1, slack: float = 0.01) -> DataFrame:
    """Months in which one insurer's reserves fell by about as much as another's rose.

    ``share`` is the least part of its reserves that a giver loses, ``slack`` how far the
    rise may be from the fall.  Amounts are joined by bands as wide as the slack allows, so
    a fall meets only rises near it and never all insurers of the month."""
    reserves = statement_series_of(spark, source_dir, accounts=[RESERVE])
    before = F.lag("value").over(Window.partitionBy(*SERIES_KEYS).orderBy("Periode"))
    changes = reserves.select(*SERIES_KEYS, "Periode", before.alias("before"), (F.col("value") - before).alias("change"))
    width = max(math.log1p(slack) - math.log1p(-slack), 1e-6)
    fall = -F.col("change")
    # A little more than the slack, as logarithms are rounded; the exact test follows.
    least, most = (_band(fall * (1 + way * slack) * (1 + way * 1e-9), width) for way in (-1, 1))
    givers = (changes.where((F.col("before") > 0) & (F.col("change") <= -share * F.col("before")))
              .select("sector", "Periode", F.col("entity_id").alias("giver_id"), fall.alias("fall"),
                      F.explode(F.sequence(least, most)).alias("band")))
    receivers = changes.where("change > 0").select(
        "sector", "Periode", F.col("entity_id").alias("receiver_id"), F.col("change").alias("rise"),
        _band(F.col("change"), width).alias("band"))
    near = F.abs(F.col("rise") - F.col("fall")) <= slack * F.col("fall")
    return (givers.join(receivers, ["sector", "Periode", "band"])
            .where(near & (F.col("giver_id") != F.col("receiver_id")))
            .select("sector", "Periode", "giver_id", "receiver_id", "fall", "rise"))


def reporting_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken runs of due reports that an insurer filed or missed."""
    each = F.array(*[F.struct(F.lit(name).alias("statement"), F.col(f"{name}_filed").alias("filed"))
                     for name in (BALANCE, INCOME)])
    due = reporting_calendar(spark, source_dir).where("due").select("entity_id", "month", F.inline(each))
    of_insurer = Window.partitionBy("entity_id", "statement").orderBy("month")
    turned = F.coalesce(F.lag("filed").over(of_insurer) != F.col("filed"), F.lit(False)).cast("int")
    runs = (due.withColumn("turned", turned).withColumn("run", F.sum("turned").over(of_insurer))
            .groupBy("entity_id", "statement", "run")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.first("filed").alias("filed"), F.count(F.lit(1)).alias("reports")))
    last = F.max("run").over(Window.partitionBy("entity_id", "statement"))
    return runs.withColumn("latest", F.col("run") == last).drop("run")


def solvency_cover(spark: SparkSession, source_dir: str, level: float = 1.2) -> DataFrame:
    """How far each insurer's capital covers what its risks ask for, quarter by quarter,
    and since when it has been below ``level``."""
    newest = F.max_by(F.struct("available", "minimum", "charges"), F.struct("submitted_at", "return_id"))
    returns = (read_capital_returns(spark, source_dir).where("as_of is not null")
               .groupBy("entity_id", "as_of").agg(newest.alias("newest")).select("entity_id", "as_of", "newest.*"))
    # A null charge makes the sum null.
    charged = F.when(F.size("charges") > 0, F.aggregate(
        "charges", F.lit(0.0), lambda total, charge: total + charge.amount))
    required = F.when(charged.isNotNull(), F.greatest(charged, F.coalesce("minimum", F.lit(0.0))))
    quarters = returns.select("entity_id", "as_of", "available", required.alias("required")).withColumn(
        "cover", F.try_divide("available", "required")).withColumn("short", F.col("cover") < level)
    in_order = Window.partitionBy("entity_id").orderBy("as_of")
    goes_on = F.coalesce(F.lag("short").over(in_order), F.lit(False))
    return (quarters.withColumn("began", F.when(F.col("short") & ~goes_on, F.col("as_of")))
            .withColumn("short_since", F.when(F.col("short"), F.last("began", ignorenulls=True).over(in_order)))
            .drop("began"))
