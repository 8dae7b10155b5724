"""Explaining and comparing insurers: what moved an indicator, and who is most alike."""

from __future__ import annotations

from itertools import combinations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.indicators import (
    INDICATORS, ROLLED_INPUTS, amount_column, indicator_columns, roll_column)
from premia.operators.nearest import nearest_rows
from premia.operators.series import SERIES_KEYS
from premia.operators.trends import months_back, rolling_mean, with_month_number
from premia.plans.indicators import indicators_long, ranked_among_peers, year_end_indicators
from premia.plans.panels import combined_panel
from premia.session import new_work_dir

# The accounts behind each indicator: those that enter as 12-month means, then those
# that enter with the month's own amount.
MEANS_BEHIND = {
    "roa": ["Income (Loss) Before Tax", "Total Assets"],
    "roe": ["Income (Loss) Before Tax"],
    "investment_yield_rate": ["Investment Yield", "Total Investment"],
    "loss_rate": ["Total Claims and Benefits", "Total Net Premium Income"],
    "expense_rate": ["Total Operating Expenses", "Total Net Premium Income"],
    "combined_rate": ["Total Claims and Benefits", "Total Operating Expenses", "Total Net Premium Income"],
    "cession_rate": ["Reinsurance Income", "Premium Income"],
    "retention_rate": ["Reinsurance Income", "Premium Income"],
    "net_income_rate": ["Income (Loss) After Tax", "Total Net Premium Income"],
    "premium_to_claim": ["Total Net Premium Income", "Total Claims and Benefits"],
    "premium_to_claim_and_ga": ["Total Net Premium Income", "Total Claims and Benefits",
                                "General And Administration Expenses"],
}
AMOUNTS_BEHIND = {
    "roe": ["Total Equities"],
    "liquid_cover": ["Cash and Bank", "Time Deposit", "Total Payable"],
    "investment_adequacy": ["Cash and Bank", "Total Investment", "Total Technical Reserve"],
}


def operands(indicator: str) -> dict[str, str]:
    """The panel column of each account behind ``indicator``."""
    return ({a: roll_column(a) for a in MEANS_BEHIND.get(indicator, [])}
            | {a: amount_column(a) for a in AMOUNTS_BEHIND.get(indicator, [])})


def shares_of_change(indicator: str) -> dict[str, Column]:
    """How much each account contributed to the indicator's change from ``old`` to ``new``.

    That is its Shapley value: the mean change at its own switch over all orders of switching
    the accounts.  An order matters only by what was switched before, so each set of
    accounts counts with the part of the orders in which it comes first."""
    accounts = list(operands(indicator))

    def value(switched: frozenset[str]) -> Column:
        def side(account: str) -> str:
            return "new" if account in switched else "old"
        mixed = indicator_columns(lambda a: F.col(f"{side(a)}.{roll_column(a)}"),
                                  lambda a: F.col(f"{side(a)}.{amount_column(a)}"))
        return mixed[INDICATORS.index(indicator)]

    values = {frozenset(s): value(frozenset(s))
              for size in range(len(accounts) + 1) for s in combinations(accounts, size)}
    shares = {}
    for account in accounts:
        before = [s for s in values if account not in s]
        orders = [factorial(len(s)) * factorial(len(accounts) - 1 - len(s)) for s in before]
        shares[account] = sum(n * (values[s | {account}] - values[s])
                              for n, s in zip(orders, before)) / factorial(len(accounts))
    return shares


def indicator_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What moved each insurer's indicators between two year ends, account by account.

    The contributions to an indicator sum to its change.  They are NULL where some mix of old
    and new amounts has no value, as its denominator is zero."""
    panel = with_month_number(combined_panel(spark, source_dir))
    panel = panel.withColumns({roll_column(a): rolling_mean(F.col(amount_column(a)), SERIES_KEYS)
                               for a in ROLLED_INPUTS if roll_column(a) not in panel.columns})
    columns = sorted({column for i in INDICATORS for column in operands(i).values()})
    state = F.struct(*columns, *INDICATORS)
    years = (panel.where(F.month("Periode") == 12)
             .select(*SERIES_KEYS, F.col("year").cast("int").alias("year"), state.alias("new"),
                     months_back(state, SERIES_KEYS).alias("old")))
    rows = []
    for indicator in INDICATORS:
        shares, known = shares_of_change(indicator), F.col(f"old.{indicator}") + F.col(f"new.{indicator}")
        rows += [F.struct(F.lit(indicator).alias("indicator"), F.lit(account).alias("account"),
                          F.col(f"old.{column}").alias("old_value"), F.col(f"new.{column}").alias("new_value"),
                          shares[account].alias("contribution"), known.isNotNull().alias("known"))
                 for account, column in operands(indicator).items()]
    return years.select(*SERIES_KEYS, "year", F.inline(F.array(*rows))).where("known").drop("known")


def indicator_ranks(spark: SparkSession, year_ends: DataFrame) -> DataFrame:
    """Each insurer's rank on every indicator in its sector and year, and their number ``n``.

    Only insurers with all indicators take part; equal values share the lowest rank."""
    complete = year_ends.dropna(subset=INDICATORS)
    path = new_work_dir(spark, "complete-indicators")
    indicators_long(complete, [*SERIES_KEYS, "year"]).write.parquet(path)
    group = ["sector", "year", "indicator"]
    ranked = ranked_among_peers(spark, spark.read.parquet(path), group)
    lowest = ranked.groupBy(*group, "value").agg(F.min("position").alias("lowest"))
    return (ranked.join(lowest, [*group, "value"]).groupBy("sector", "year", "entity_id")
            .agg(F.max("n").alias("n"), *[F.max(F.when(F.col("indicator") == i, F.col("lowest"))).alias(i)
                                          for i in INDICATORS]))


def nearest_peers(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k insurers of the same sector whose year-end indicators rank most like an insurer's own."""
    ranks = indicator_ranks(spark, year_end_indicators(spark, source_dir))
    return nearest_rows(spark, ranks, ["sector", "year"], "entity_id", INDICATORS, "n", k).select(
        "sector", "entity_id", "year", "rank", "peer_id", "distance")
