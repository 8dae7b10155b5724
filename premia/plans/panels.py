"""Monthly panels: accounts side by side, trend columns and financial indicators.

A panel has one row per series and month.  The series key is a parameter:
``["sector", "entity_id"]`` gives one series per insurer, ``["sector"]`` one
per sector (sums over insurers).  Trends are computed for the chart's tracked
accounts: the year-to-date delta, the 12-month mean and year-on-year growth.
The 13 indicators are computed on the same row from those means and amounts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.accounts import (
    BALANCE, INCOME, LIFE, MONTH_COLUMNS, NON_LIFE, PANEL_SECTORS, AccountChart, snake_name)
from premia.functions.indicators import (
    INDICATORS, ROLLED_INPUTS, delta_column, growth_column, indicator_columns, roll_column)
from premia.operators.series import (
    END_YEAR, SERIES_KEYS, START_YEAR, explode_months, series_years, statement_series)
from premia.operators.trends import (
    rolling_mean, with_month_number, with_yoy_growth, ytd_delta)
from premia.plans import inputs
from premia.sources.sinks import overwrite_table


def wide_accounts(long: DataFrame, keys: list[str], accounts: list[str]) -> DataFrame:
    """One row per series and month, one column per account (snake-case name).

    A conditional aggregation over known accounts: one shuffle, no discovery
    job for the pivot values."""
    aggs = [F.max(F.when(F.col("account") == a, F.col("value"))).alias(snake_name(a))
            for a in accounts]
    return long.groupBy(*keys, "Periode").agg(*aggs)


def wide_from_years(years: DataFrame, keys: list[str], accounts: list[str]) -> DataFrame:
    """``wide_accounts`` from one row per series, account and year with its 12 ``months``.

    Years are dealt out by series and become months only there, so the shuffle moves one
    row for each account and year."""
    months = explode_months(years.repartition(*keys), [*keys, "account"])
    return wide_accounts(months, keys, accounts)


def trend_panel(wide: DataFrame, keys: list[str], chart: AccountChart,
                accounts: list[str]) -> DataFrame:
    """Adds year, trend columns of the tracked accounts and the 13 indicators.

    All windows share one partitioning (the series key) and one ordering, so
    the plan has a single exchange and sort for them."""
    tracked = chart.tracked()
    rolled = tracked + [a for a in ROLLED_INPUTS if a not in tracked]
    df = with_month_number(wide).withColumn("year", F.year("Periode"))
    df = df.withColumns({
        **{delta_column(a): ytd_delta(F.col(snake_name(a)), keys) for a in tracked},
        **{roll_column(a): rolling_mean(F.col(snake_name(a)), keys) for a in rolled},
    })
    df = with_yoy_growth(df, {growth_column(a): snake_name(a) for a in tracked}, keys)
    trend_cols = [c for a in tracked
                  for c in (delta_column(a), roll_column(a), growth_column(a))]
    df = df.select("*", *indicator_columns())
    return df.select(*keys, "Periode", "year", *[snake_name(a) for a in accounts],
                     *trend_cols, *INDICATORS)


def panel_from_long(long: DataFrame, keys: list[str], chart: AccountChart) -> DataFrame:
    accounts = chart.canonical(BALANCE) + chart.canonical(INCOME)
    # One hash partitioning on the series key serves the pivot (its keys are a
    # superset) and every window after it, so the plan shuffles once.
    wide = wide_accounts(long.repartition(*keys), keys, accounts)
    return trend_panel(wide, keys, chart, accounts)


def panel_from_years(years: DataFrame, keys: list[str], chart: AccountChart) -> DataFrame:
    """The panel from one row per series, account and year with its 12 ``months``."""
    accounts = chart.canonical(BALANCE) + chart.canonical(INCOME)
    return trend_panel(wide_from_years(years, keys, accounts), keys, chart, accounts)


def insurer_panel(current: DataFrame, chart: AccountChart, start_year: int = START_YEAR,
                  end_year: int = END_YEAR, sectors: tuple[str, ...] = PANEL_SECTORS,
                  borrowed: dict[str, str] | None = None,
                  series: DataFrame | None = None) -> DataFrame:
    """The panel of every insurer series in ``current``, with trends and indicators."""
    years = series_years(current, chart, start_year, end_year, sectors, borrowed, series)
    return panel_from_years(years, SERIES_KEYS, chart)


def statement_series_of(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                        end_year: int = END_YEAR,
                        sectors: tuple[str, ...] = PANEL_SECTORS,
                        accounts: list[str] | None = None) -> DataFrame:
    """Monthly series of every canonical account, or only of ``accounts``."""
    current, series = inputs.current_with_series(spark, source_dir, start_year, end_year,
                                                 amounts_of=accounts)
    long = statement_series(current, inputs.chart(spark, source_dir), start_year, end_year, sectors,
                            series=series, accounts=accounts)
    return long if accounts is None else long.where(F.col("account").isin(list(accounts)))


def combined_panel(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                   end_year: int = END_YEAR,
                   sectors: tuple[str, ...] = PANEL_SECTORS,
                   received_before: str | None = None) -> DataFrame:
    """Per-insurer panel of life and non-life insurers with trends and indicators.

    ``received_before``, a UTC time, gives the panel as it stood then."""
    chart = inputs.chart(spark, source_dir)
    current, series = inputs.current_with_series(spark, source_dir, start_year, end_year, received_before)
    return insurer_panel(current, chart, start_year, end_year, sectors, series=series)


def single_sector_panel(spark: SparkSession, source_dir: str, sector: str,
                        start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    """Per-insurer panel of one sector with account and trend columns, without indicators."""
    return combined_panel(spark, source_dir, start_year, end_year, (sector,)).drop(*INDICATORS)


def life_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Life insurers: accounts and trend columns per insurer and month."""
    return single_sector_panel(spark, source_dir, LIFE)


def non_life_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-life insurers: accounts (harmonized names, no policy loans) and trend columns."""
    return single_sector_panel(spark, source_dir, NON_LIFE)


LIFE_TABLE = "life_insurance"
NON_LIFE_TABLE = "non_life_insurance"
COMBINED_TABLE = "life_non_life"


def write_panels(spark: SparkSession, source_dir: str, out_dir: str,
                 start_year: int = START_YEAR, end_year: int = END_YEAR) -> dict[str, str]:
    """The batch job: replace the three panel tables under ``out_dir``.

    The combined panel is computed once and written partitioned by sector;
    the two sector tables are then cut from that written table (partition
    pruning, no recomputation), so a lost executor late in the job costs a
    re-read of the panel, not a rerun of the whole pipeline."""
    paths = {name: os.path.join(out_dir, name)
             for name in (COMBINED_TABLE, LIFE_TABLE, NON_LIFE_TABLE)}
    overwrite_table(combined_panel(spark, source_dir, start_year, end_year),
                    paths[COMBINED_TABLE], partition_by=["sector"])
    combined = spark.read.parquet(paths[COMBINED_TABLE])
    for sector, name in ((LIFE, LIFE_TABLE), (NON_LIFE, NON_LIFE_TABLE)):
        overwrite_table(combined.where(F.col("sector") == sector).drop(*INDICATORS), paths[name])
    return paths


def sector_panel_from_totals(totals: DataFrame, chart: AccountChart) -> DataFrame:
    long = totals.select("sector", "account", "Periode", F.col("total").alias("value"))
    return panel_from_long(long, ["sector"], chart)


def sector_totals(long: DataFrame) -> DataFrame:
    """Sums over insurers of each sector, account and month; ``reporting``
    counts insurers with a value.  Partial sums are taken before the shuffle."""
    return (long.groupBy("sector", "statement", "account", "Periode")
            .agg(F.sum("value").alias("total"), F.count("value").alias("reporting")))


def sector_panel(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                 end_year: int = END_YEAR) -> DataFrame:
    """Panel at sector grain: sector totals with trends and indicators."""
    chart = inputs.chart(spark, source_dir)
    long = statement_series_of(spark, source_dir, start_year, end_year)
    return sector_panel_from_totals(sector_totals(long), chart)


LEVEL_KEYS = ["level", "sector", "group_id", "entity_id"]


def level_totals(years: DataFrame, insurers: DataFrame) -> DataFrame:
    """Monthly sums (``months``) of every account and year for the market, each sector, each
    insurer group and each insurer, told apart by ``level``.

    A group can file in several sectors.  An insurer of no group is a group of its own, with
    its entity_id in place of a group_id.  All levels are summed in one pass, and partly
    before the shuffle."""
    groups = insurers.select("entity_id", "group_id")
    amounts = years.select("sector", "entity_id", "account", "year",
                           *[F.col("months")[i].alias(m) for i, m in enumerate(MONTH_COLUMNS)])
    filed = (amounts.join(groups, "entity_id", "left")
             .withColumn("alone", F.when(F.col("group_id").isNull(), F.col("entity_id"))))
    cell = ["account", "year"]
    sets = {"market": cell, "sector": ["sector", *cell], "group": ["group_id", "alone", *cell],
            "insurer": ["sector", "group_id", "alone", "entity_id", *cell]}
    columns = ["sector", "group_id", "alone", "entity_id"]
    summed = filed.groupingSets(list(sets.values()), *columns, *cell).agg(
        *[F.sum(m).alias(m) for m in MONTH_COLUMNS],
        *[F.grouping(c).alias(f"all_{c}") for c in ("sector", "alone", "entity_id")])
    level = (F.when(F.col("all_entity_id") == 0, "insurer").when(F.col("all_alone") == 0, "group")
             .when(F.col("all_sector") == 0, "sector").otherwise("market"))
    return summed.select(level.alias("level"), "sector", "group_id", F.coalesce("entity_id", "alone").alias("entity_id"),
                         *cell, F.array(*MONTH_COLUMNS).alias("months"))


def group_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account totals, trends and indicators by month for market, sectors, groups and insurers."""
    chart = inputs.chart(spark, source_dir)
    current, series = inputs.current_with_series(spark, source_dir, START_YEAR, END_YEAR)
    years = series_years(current, chart, series=series)
    return panel_from_years(level_totals(years, inputs.insurers(spark, source_dir)), LEVEL_KEYS, chart)
