"""From current statement lines to monthly account series.

The panels are built from year-end (December) reports: a December report
holds all twelve months of its year.  Each filed label is matched to a
canonical account through the chart (a sector's own aliases included); a
series is one insurer in one sector.  Every series gets every canonical
account of both statements for every month of the year range, NULL where
nothing was reported, so that "twelve rows back" is always "twelve months
back" in the trend windows.

If one account is given by more than one line for a series, statement and
year (two December reports, or a label repeated in a filing), the amounts
cannot be told apart; that statement-year is set to NULL and is listed by
``december_conflicts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premia.functions.accounts import ABSENT_ACCOUNTS, MONTH_COLUMNS, PANEL_SECTORS, AccountChart
from premia.functions.dates import period

SERIES_KEYS = ["sector", "entity_id"]
LONG_COLUMNS = ["sector", "entity_id", "statement", "account", "Periode", "value"]
START_YEAR = 2018
END_YEAR = 2023


def in_years(date: Column, start_year: int, end_year: int) -> Column:
    """A date range test (not year()), so it can reach a Parquet scan."""
    return (date >= F.lit(dt.date(start_year, 1, 1))) & (date <= F.lit(dt.date(end_year, 12, 31)))


def year_end_reports(current: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR,
                     sectors: tuple[str, ...] = PANEL_SECTORS) -> DataFrame:
    """Current lines of reports dated in December (any day) of the year range."""
    return current.where(in_years(F.col("report_date"), start_year, end_year)
                         & (F.month("report_date") == 12)
                         & F.col("sector").isin(list(sectors)))


def match_accounts(lines: DataFrame, chart: AccountChart,
                   borrowed: dict[str, str] | None = None, how: str = "inner") -> DataFrame:
    """Lines whose label is a chart label of their statement, for all sectors or
    theirs; adds ``canonical`` (the account) and ``position``.  Unmatched lines
    are dropped, or kept with NULL ``canonical`` when ``how`` is ``"left"``.
    ``borrowed`` lets a sector also use another sector's own labels
    (``{"reassurance": "non_life_insurance"}``)."""
    c = chart.table.select(
        F.col("statement").alias("chart_statement"), F.col("sector").alias("chart_sector"),
        F.col("label").alias("chart_label"), F.col("account").alias("canonical"),
        F.col("position"))
    sector_ok = F.col("chart_sector").isNull() | (F.col("chart_sector") == F.col("sector"))
    for sector, lender in (borrowed or {}).items():
        sector_ok = sector_ok | ((F.col("sector") == sector) & (F.col("chart_sector") == lender))
    cond = ((F.col("statement") == F.col("chart_statement"))
            & (F.col("account") == F.col("chart_label")) & sector_ok)
    return (lines.join(c, cond, how)
            .drop("chart_statement", "chart_sector", "chart_label"))


def with_amounts_of(lines: DataFrame, chart: AccountChart, accounts: list[str]) -> DataFrame:
    """``lines`` with amounts only where the label can stand for one of ``accounts``.

    The other lines still count in finding accounts given more than once, but no longer
    carry twelve amounts through the shuffles that follow."""
    labels = (chart.table.where(F.col("account").isin(list(accounts)))
              .select(F.col("label").alias("wanted")).distinct())
    amounts = {m: F.when(F.col("wanted").isNotNull(), F.col(m)) for m in MONTH_COLUMNS}
    return (lines.join(labels, F.col("account") == F.col("wanted"), "left")
            .withColumns(amounts).drop("wanted"))


def series_of(current: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR,
              sectors: tuple[str, ...] = PANEL_SECTORS) -> DataFrame:
    """The (sector, entity_id) series: any current line in the sectors and years."""
    return (current.where(in_years(F.col("report_date"), start_year, end_year)
                          & F.col("sector").isin(list(sectors)))
            .select(*SERIES_KEYS).distinct())


def year_end_accounts(year_end: DataFrame, chart: AccountChart,
                      borrowed: dict[str, str] | None = None) -> DataFrame:
    """One row per series, statement, year and canonical account that has
    December lines: ``lines`` counts them, ``months`` holds the 12 amounts of
    one of them, and ``conflict`` marks statement-years where some account has
    more than one line.

    Lines are dealt out by statement-year, which serves both the grouping and the window."""
    one_year = [*SERIES_KEYS, "statement", "year"]
    matched = match_accounts(year_end, chart, borrowed).select(
        *SERIES_KEYS, "statement", F.year("report_date").alias("year"),
        F.col("canonical").alias("account"), "report_date",
        F.array(*MONTH_COLUMNS).alias("months")).repartition(*one_year)
    per_account = (matched.groupBy(*one_year, "account")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.min_by("months", "report_date").alias("months"),
                        F.array_sort(F.collect_set("report_date")).alias("report_dates")))
    return per_account.withColumn("conflict", F.max("lines").over(Window.partitionBy(*one_year)) > 1)


def series_years(current: DataFrame, chart: AccountChart,
                 start_year: int = START_YEAR, end_year: int = END_YEAR,
                 sectors: tuple[str, ...] = PANEL_SECTORS,
                 borrowed: dict[str, str] | None = None,
                 series: DataFrame | None = None,
                 accounts: list[str] | None = None) -> DataFrame:
    """One row per series, statement, canonical account and year with the
    year's 12 monthly amounts (``months``, NULL when there are none).

    ``series`` lists the (sector, entity_id) of the current filings of those years, when they
    are known without going through the lines.  With ``accounts`` only statements that have
    one of them are read, and other accounts may be left out.

    A statement-year's accounts, at most the chart's, are gathered where they were judged, so
    the join with all series and years moves no line again."""
    one_year = [*SERIES_KEYS, "statement", "year"]
    pairs = [(st, acc) for st, acc, _ in chart.canonical_pairs()]
    # Names that the chart does not know leave nothing to choose from.
    pairs = [p for p in pairs if accounts is None or p[1] in accounts] or pairs
    statements = list(dict.fromkeys(st for st, _ in pairs))
    by_statement = F.array(*[
        F.struct(F.lit(st).alias("statement"),
                 F.array(*[F.lit(acc) for s, acc in pairs if s == st]).alias("accounts"))
        for st in statements])
    if series is None:
        series = series_of(current, start_year, end_year, sectors)
    else:
        series = series.where(F.col("sector").isin(list(sectors))).select(*SERIES_KEYS).distinct()
    spine = (series.select(*SERIES_KEYS, F.inline(by_statement))
             .select("*", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year")))
    year_end = (year_end_reports(current, start_year, end_year, sectors)
                .where(F.col("statement").isin(statements)))
    filed = (year_end_accounts(year_end, chart, borrowed).where(~F.col("conflict"))
             .groupBy(*one_year)
             .agg(F.map_from_entries(F.collect_list(F.struct("account", "months"))).alias("filed")))
    joined = (spine.join(filed, one_year, "left")
              .select(*one_year, "filed", F.explode("accounts").alias("account"))
              .select(*one_year, "account",
                      F.try_element_at("filed", F.col("account")).alias("months")))
    absent = None
    for sector, names in ABSENT_ACCOUNTS.items():
        cond = (F.col("sector") == sector) & F.col("account").isin(list(names))
        absent = cond if absent is None else absent | cond
    if absent is not None:
        joined = joined.withColumn("months", F.when(~absent, F.col("months")))
    return joined


def explode_months(years: DataFrame, keep: list[str]) -> DataFrame:
    """One row per month from a row per year holding a 12-element ``months`` array."""
    with_month = years.select(*keep, "year", "months",
                              F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return with_month.select(*keep, period(F.col("year"), F.col("month")).alias("Periode"),
                             F.element_at("months", F.col("month")).alias("value"))


def statement_series(current: DataFrame, chart: AccountChart,
                     start_year: int = START_YEAR, end_year: int = END_YEAR,
                     sectors: tuple[str, ...] = PANEL_SECTORS,
                     borrowed: dict[str, str] | None = None,
                     series: DataFrame | None = None,
                     accounts: list[str] | None = None) -> DataFrame:
    """Long monthly series: (sector, entity_id, statement, account, Periode, value)."""
    years = series_years(current, chart, start_year, end_year, sectors, borrowed, series, accounts)
    return explode_months(years, [*SERIES_KEYS, "statement", "account"]).select(*LONG_COLUMNS)


def unpivot_months(lines: DataFrame, ids: list[str]) -> DataFrame:
    """One row per line and calendar month (1-12), keeping NULL cells."""
    months = F.array(*[F.struct(F.lit(i + 1).alias("month"), F.col(m).alias("value"))
                       for i, m in enumerate(MONTH_COLUMNS)])
    return lines.select(*ids, F.inline(months))
