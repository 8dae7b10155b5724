"""Premiums of months for which reports are still coming in.

A month's premium is complete only when its last report has arrived.  How late reports
came in the past says how much is still missing: for each number of months since a
report month, a factor tells by how much the premium known then grew in one more month,
over all months old enough to show it (a chain-ladder triangle).  An open month is carried
on by the factors that it has still before it.

Filings are reduced to one premium for each insurer and month, then to sums by sector,
month and delay.  Everything after that has at most one row for each sector, month and delay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.accounts import INCOME, MONTH_COLUMNS, PANEL_SECTORS
from premia.functions.dates import utc_date
from premia.operators.series import END_YEAR, START_YEAR, match_accounts
from premia.operators.trends import month_number
from premia.operators.ingest import clean_lines
from premia.plans import inputs

PREMIUM = "Premium Income"
#: Months after which a month counts as complete.
COMPLETE_AFTER = 24
UNTIL = dt.date(2022, 6, 1)


def first_premiums(spark: SparkSession, source_dir: str) -> DataFrame:
    """sector, Periode, premium and delay (months until it came) of each insurer's first
    filing for a month that states one premium."""
    lines = clean_lines(inputs.raw_lines_in_years(spark, source_dir, START_YEAR, END_YEAR)).where(
        (F.col("statement") == INCOME) & F.col("sector").isin(*PANEL_SECTORS))
    stated = F.element_at(F.array(*MONTH_COLUMNS), F.month("report_date"))
    filings = (match_accounts(lines, inputs.chart(spark, source_dir)).where(F.col("canonical") == PREMIUM)
               .groupBy("filing_id", "sector", "entity_id", "submitted_at",
                        F.trunc("report_date", "month").alias("Periode"))
               .agg(F.max(stated).alias("premium"), F.count(F.lit(1)).alias("lines"))
               .where("lines = 1 and premium is not null"))
    first = F.min(F.struct("submitted_at", "filing_id", "premium")).alias("first")
    delay = month_number(utc_date(F.col("first.submitted_at"))) - month_number(F.col("Periode"))
    return (filings.groupBy("sector", "entity_id", "Periode").agg(first)
            .select("sector", "Periode", F.col("first.premium").alias("premium"), delay.alias("delay")))


def _received(by_delay: Column, delay: Column) -> Column:
    """The premium that had come at most ``delay`` months after its month."""
    return F.aggregate(F.filter(by_delay, lambda e: e.delay <= delay), F.lit(0.0), lambda sum_, e: sum_ + e.premium)


def development(premiums: DataFrame, until: dt.date) -> DataFrame:
    """sector, Periode, age, came (whether any premium came by ``until``) and ``known``: the
    premium received after 0, 1 ... months, at place 1, 2 ..."""
    by_delay = (premiums.groupBy("sector", "Periode", "delay").agg(F.sum("premium").alias("premium"))
                .groupBy("sector", "Periode").agg(F.collect_list(F.struct("delay", "premium")).alias("by_delay")))
    age = month_number(F.lit(until)) - month_number(F.col("Periode"))
    return by_delay.select(
        "sector", "Periode", age.cast("int").alias("age"), (F.array_min("by_delay.delay") <= age).alias("came"),
        F.transform(F.sequence(F.lit(0), F.lit(COMPLETE_AFTER)), lambda d: _received(F.col("by_delay"), d)).alias("known"))


def growth_factors(months: DataFrame) -> DataFrame:
    """Per sector, by how much the known premium grows from each delay to the next."""
    steps = months.select("sector", "age", "known", F.explode(F.sequence(F.lit(0), F.lit(COMPLETE_AFTER - 1))).alias("delay"))
    known = [F.sum(F.element_at("known", F.col("delay") + place)) for place in (1, 2)]
    return (steps.where("age > delay").groupBy("sector", "delay")
            .agg(F.coalesce(F.try_divide(known[1], known[0]), F.lit(1.0)).alias("factor")))


def premium_completion(spark: SparkSession, source_dir: str, until: dt.date = UNTIL) -> DataFrame:
    """Each sector's premium for every month up to ``until``: what had come by then, what
    it was likely to become, and what it became."""
    months = development(first_premiums(spark, source_dir), until)
    factors = growth_factors(months).groupBy("sector").agg(
        F.sort_array(F.collect_list(F.struct("delay", "factor"))).alias("factors"))
    ahead = F.filter(F.coalesce("factors", F.array()), lambda f: f.delay >= F.col("age"))
    received = F.element_at("known", F.least("age", F.lit(COMPLETE_AFTER)) + 1)
    return (months.where("age >= 0 and came").join(factors, "sector", "left").select(
        "sector", "Periode", "age", received.alias("received"),
        F.aggregate(ahead, received, lambda product, f: product * f.factor).alias("estimated"),
        F.element_at("known", COMPLETE_AFTER + 1).alias("final")))
