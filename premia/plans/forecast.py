"""Forecasts of monthly premium and claims from monthly flows.

Income amounts are filed year to date.  The change between two reported months
of a year, spread evenly over the months it covers, is each month's own flow, so
an insurer that files quarterly counts like one that files monthly.  The
forecast for a calendar month of the coming year is the mean flow of that
calendar month over the last ``history_years`` years that have it (a seasonal
mean), and the forecast year-to-date amount is the running sum of those flows.
Every step is a grouped aggregation or a window per series, so the work spreads
over the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.functions.accounts import INCOME, NON_LIFE, REASSURANCE, SECTORS
from premia.functions.dates import period
from premia.operators.series import END_YEAR, SERIES_KEYS, START_YEAR, statement_series
from premia.plans import inputs

FORECAST_ACCOUNTS = ("Premium Income", "Total Claims and Benefits")


def monthly_flows(long: DataFrame) -> DataFrame:
    """Monthly flows of income accounts from their year-to-date series.

    Months after a year's last reported one have no flow."""
    year = Window.partitionBy(*SERIES_KEYS, "statement", "account", F.year("Periode")).orderBy("Periode")
    before = year.rowsBetween(Window.unboundedPreceding, -1)
    onwards = year.rowsBetween(0, Window.unboundedFollowing)
    reported = F.when(F.col("value").isNotNull(),
                      F.struct(F.month("Periode").alias("month"), F.col("value").alias("total")))
    spans = long.select(*SERIES_KEYS, "account", "Periode",
                        F.last(reported, ignorenulls=True).over(before).alias("start"),
                        F.first(reported, ignorenulls=True).over(onwards).alias("end"))
    change = F.col("end.total") - F.coalesce(F.col("start.total"), F.lit(0.0))
    months = F.col("end.month") - F.coalesce(F.col("start.month"), F.lit(0))
    return spans.select(*SERIES_KEYS, "account", "Periode", (change / months).alias("flow"))


def seasonal_forecast(flows: DataFrame, target_year: int, history_years: int = 3) -> DataFrame:
    """Mean flow per series, account and calendar month over the history window,
    placed in ``target_year``; ``ytd_forecast`` is the running sum in that year."""
    history = flows.where((F.year("Periode") >= target_year - history_years)
                          & (F.year("Periode") < target_year) & F.col("flow").isNotNull())
    means = (history.groupBy(*SERIES_KEYS, "account", F.month("Periode").alias("month"))
             .agg(F.avg("flow").alias("flow_forecast"),
                  F.count("flow").alias("basis_years")))
    running = Window.partitionBy(*SERIES_KEYS, "account").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    return means.select(
        *SERIES_KEYS, "account", period(F.lit(target_year), F.col("month")).alias("Periode"),
        "flow_forecast", F.sum("flow_forecast").over(running).alias("ytd_forecast"),
        "basis_years")


def account_forecast(spark: SparkSession, source_dir: str, history_years: int = 3,
                     accounts: tuple[str, ...] = FORECAST_ACCOUNTS,
                     start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    """Next year's monthly premium and claims per insurer of every sector, from a
    seasonal mean of flows.  Reinsurers' lines are matched with the non-life labels too."""
    current, series = inputs.current_with_series(spark, source_dir, start_year, end_year,
                                                 amounts_of=list(accounts))
    long = statement_series(current, inputs.chart(spark, source_dir), start_year, end_year,
                            SECTORS, {REASSURANCE: NON_LIFE}, series, list(accounts))
    chosen = long.where((F.col("statement") == INCOME) & F.col("account").isin(list(accounts)))
    return seasonal_forecast(monthly_flows(chosen), end_year + 1, history_years)
