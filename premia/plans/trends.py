"""Trend views over the monthly series: panels' trend columns and long-form trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.accounts import INCOME, NON_LIFE, REASSURANCE, SOCIAL
from premia.functions.indicators import delta_column, growth_column, roll_column
from premia.operators import trends as ops
from premia.operators.series import END_YEAR, SERIES_KEYS, START_YEAR
from premia.plans import inputs
from premia.plans.panels import (
    combined_panel, insurer_panel, sector_panel, sector_totals, statement_series_of)

LONG_KEYS = [*SERIES_KEYS, "statement", "account"]


def tracked_trends(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                   end_year: int = END_YEAR) -> DataFrame:
    """Delta, 12-month mean and year-on-year growth of the tracked accounts per insurer."""
    tracked = inputs.chart(spark, source_dir).tracked()
    cols = [c for a in tracked for c in (delta_column(a), roll_column(a), growth_column(a))]
    return combined_panel(spark, source_dir, start_year, end_year).select(
        *SERIES_KEYS, "Periode", *cols)


def rolling_12m_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-month mean of every canonical account of every insurer series."""
    long = ops.with_month_number(statement_series_of(spark, source_dir))
    return long.select(*LONG_KEYS, "Periode",
                       ops.rolling_mean(F.col("value"), LONG_KEYS).alias("roll"))


def yoy_growth_all_accounts(spark: SparkSession, source_dir: str, fill: bool = True) -> DataFrame:
    """Year-on-year percent growth of every canonical account, gaps forward-filled by default."""
    long = ops.with_month_number(statement_series_of(spark, source_dir))
    grown = ops.with_yoy_growth(long, {"growth": "value"}, LONG_KEYS, fill=fill)
    return grown.select(*LONG_KEYS, "Periode", "growth")


def income_monthly_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly income amounts recovered from year-to-date figures."""
    long = ops.with_month_number(
        statement_series_of(spark, source_dir).where(F.col("statement") == INCOME))
    return long.select(*SERIES_KEYS, "account", "Periode",
                       ops.ytd_delta(F.col("value"), LONG_KEYS).alias("flow"))


def interval_difference(spark: SparkSession, source_dir: str, interval: int = 1) -> DataFrame:
    """Differences over reported (non-NULL) months; January keeps its value."""
    long = statement_series_of(spark, source_dir)
    return ops.interval_difference(long, LONG_KEYS, "value", interval).select(
        *LONG_KEYS, "Periode", "diff")


def sector_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector totals of every canonical account per month and the number of insurers reporting."""
    return sector_totals(statement_series_of(spark, source_dir)).select(
        "sector", "statement", "account", "Periode", "total", "reporting")


def sector_loss_rate_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sector's twelve-month loss rate (mean claims over mean net premium), monthly."""
    return sector_panel(spark, source_dir).select("sector", "Periode", "loss_rate")


def reassurance_social_panel(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                             end_year: int = END_YEAR) -> DataFrame:
    """Per-insurer panels of reinsurers and social insurers with trends and indicators.

    Reinsurers file income under the same own labels as non-life insurers,
    so their lines are matched with the non-life aliases too."""
    chart = inputs.chart(spark, source_dir)
    current, series = inputs.current_with_series(spark, source_dir, start_year, end_year)
    return insurer_panel(current, chart, start_year, end_year, (REASSURANCE, SOCIAL),
                         {REASSURANCE: NON_LIFE}, series)
