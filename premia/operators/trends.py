"""Trend windows over monthly series: deltas, 12-month means, growth, differences.

All windows are partitioned by the series key and ordered by a month number
(``year * 12 + month``), so frames are measured in calendar months even if a
series has gaps.  A series is at most a few hundred months long, so no window
partition grows with the data; scale comes from the number of series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH_NO = "_month_no"


def month_number(periode: Column) -> Column:
    return F.year(periode) * 12 + F.month(periode) - 1


def with_month_number(df: DataFrame, periode: str = "Periode") -> DataFrame:
    return df.withColumn(MONTH_NO, month_number(F.col(periode)))


def series_window(keys: list[str]):
    return Window.partitionBy(*keys).orderBy(MONTH_NO)


def ytd_delta(x: Column, keys: list[str]) -> Column:
    """Change from the previous month of the same year when both are non-NULL,
    else the amount itself (January, and any month after a gap, give the
    year-to-date total).  For balances the same rule makes January's delta the
    whole balance."""
    w = series_window(keys)
    prev = F.lag(x).over(w)
    prev_month = F.lag(F.col(MONTH_NO)).over(w)
    same_year = (prev_month == F.col(MONTH_NO) - 1) & ((F.col(MONTH_NO) % 12) != 0)
    return F.when(same_year & prev.isNotNull() & x.isNotNull(), x - prev).otherwise(x)


def rolling_mean(x: Column, keys: list[str], months: int = 12) -> Column:
    """Mean of this month and the ``months - 1`` before, NULL unless all are present."""
    frame = series_window(keys).rangeBetween(-(months - 1), 0)
    return F.when(F.count(x).over(frame) == months, F.avg(x).over(frame))


def forward_fill(x: Column, keys: list[str]) -> Column:
    """The latest non-NULL amount up to this month."""
    frame = series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(x, ignorenulls=True).over(frame)


def months_back(x: Column, keys: list[str], months: int = 12) -> Column:
    """The value of ``x`` exactly ``months`` calendar months earlier (NULL if absent)."""
    frame = series_window(keys).rangeBetween(-months, -months)
    return F.first(x).over(frame)


def growth_pct(current: Column, earlier: Column) -> Column:
    """100 * (current / earlier - 1); NULL for a NULL operand or a zero base."""
    return F.lit(100.0) * (F.try_divide(current, earlier) - F.lit(1.0))


def with_yoy_growth(df: DataFrame, columns: dict[str, str], keys: list[str],
                    fill: bool = True, months: int = 12) -> DataFrame:
    """Adds ``columns[out] = growth of column in`` for each entry.  With ``fill``
    the series is forward-filled before comparing (gaps take the last value).
    Needs ``MONTH_NO`` on ``df``."""
    filled = {out: f"_filled_{i}" for i, out in enumerate(columns)}
    if fill:
        staged = df.withColumns({filled[out]: forward_fill(F.col(src), keys)
                                 for out, src in columns.items()})
    else:
        staged = df.withColumns({filled[out]: F.col(src) for out, src in columns.items()})
    return staged.withColumns({
        out: growth_pct(F.col(filled[out]), months_back(F.col(filled[out]), keys, months))
        for out in columns}).drop(*filled.values())


def interval_difference(df: DataFrame, keys: list[str], value: str = "value",
                        interval: int = 1) -> DataFrame:
    """Differences over reported months only.

    Months whose value is NULL are dropped; a kept January row gives its own
    value, any other kept row its value minus the value ``interval`` kept rows
    earlier (across year ends), NULL when there is no such row.
    """
    if interval < 1:
        raise ValueError("interval must be a positive integer")
    kept = df.where(F.col(value).isNotNull())
    w = Window.partitionBy(*keys).orderBy("Periode")
    earlier = F.lag(F.col(value), interval).over(w)
    return kept.withColumn("diff", F.when(F.month("Periode") == 1, F.col(value))
                           .otherwise(F.col(value) - earlier))
