"""Hand-worked trend cases on single monthly series starting January 2018."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from premia.operators import trends as ops

KEYS = ["sector", "entity_id"]
N = None


def series(spark, values, drop_nulls=False):
    rows = []
    for i, v in enumerate(values):
        year, month = 2018 + i // 12, i % 12 + 1
        if drop_nulls and v is None:
            continue
        rows.append(("life_insurance", 1, dt.date(year, month, 1),
                     None if v is None else float(v)))
    return spark.createDataFrame(rows, "sector string, entity_id long, Periode date, value double")


def collect(df, col):
    return [r[col] for r in df.orderBy("Periode").collect()]


def close(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w)


W1_INPUT = [10, 30, N, 100, 150, 140, 140, 200, 260, 330, 400, 480, 20, 50]


def test_ytd_delta_gap_fall_and_new_year(spark):
    df = ops.with_month_number(series(spark, W1_INPUT))
    out = df.withColumn("d", ops.ytd_delta(F.col("value"), KEYS))
    close(collect(out, "d"), [10, 20, N, 100, 50, -10, 0, 60, 60, 70, 70, 80, 20, 30])


def test_rolling_mean_warm_up(spark):
    df = ops.with_month_number(series(spark, list(range(1, 15))))
    out = df.withColumn("r", ops.rolling_mean(F.col("value"), KEYS))
    close(collect(out, "r"), [N] * 11 + [6.5, 7.5, 8.5])


def test_rolling_mean_needs_twelve_values(spark):
    df = ops.with_month_number(series(spark, [1, N] + list(range(3, 15))))
    out = df.withColumn("r", ops.rolling_mean(F.col("value"), KEYS))
    close(collect(out, "r"), [N] * 13 + [8.5])


def test_rolling_mean_counts_calendar_months_across_gaps(spark):
    # A missing month row is not a present month: the frame is 12 calendar months.
    df = ops.with_month_number(series(spark, [1, N] + list(range(3, 15)), drop_nulls=True))
    out = df.withColumn("r", ops.rolling_mean(F.col("value"), KEYS))
    close(collect(out, "r"), [N] * 12 + [8.5])


W3_INPUT = [100, 200, 0, -50, N] + [100] * 7 + [150, N, 30, -100, 25]


def test_growth_forward_fills(spark):
    df = ops.with_month_number(series(spark, W3_INPUT))
    out = ops.with_yoy_growth(df, {"g": "value"}, KEYS, fill=True)
    close(collect(out, "g"), [N] * 12 + [50, -25, N, 100, -150])


def test_growth_without_fill(spark):
    df = ops.with_month_number(series(spark, W3_INPUT))
    out = ops.with_yoy_growth(df, {"g": "value"}, KEYS, fill=False)
    close(collect(out, "g"), [N] * 12 + [50, N, N, 100, N])


def test_interval_difference_one(spark):
    out = ops.interval_difference(series(spark, W1_INPUT), KEYS, "value", 1)
    close(collect(out, "diff"), [10, 20, 70, 50, -10, 0, 60, 60, 70, 70, 80, 20, 30])


def test_interval_difference_two_crosses_year_end(spark):
    out = ops.interval_difference(series(spark, W1_INPUT), KEYS, "value", 2)
    close(collect(out, "diff"), [10, N, 90, 120, 40, -10, 60, 120, 130, 140, 150, 20, -430])


def test_interval_must_be_positive(spark):
    with pytest.raises(ValueError):
        ops.interval_difference(series(spark, W1_INPUT), KEYS, "value", 0)


def test_complete_year_of_deltas_sums_to_december(spark):
    ytd = [5, 12, 20, 21, 30, 44, 50, 61, 70, 71, 90, 100]
    df = ops.with_month_number(series(spark, ytd))
    out = df.withColumn("d", ops.ytd_delta(F.col("value"), KEYS))
    assert sum(collect(out, "d")) == pytest.approx(100)
