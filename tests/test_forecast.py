"""Seasonal forecast of monthly flows against a direct pandas computation."""

import datetime as dt
import random

import pandas as pd
import pytest

from premia.functions.accounts import ACCOUNT_CHART_SCHEMA, SECTORS
from premia.plans.forecast import account_forecast, seasonal_forecast
from premia.sources.tables import STATEMENT_LINES_SCHEMA


def test_seasonal_forecast_matches_pandas(spark):
    rnd = random.Random(4)
    rows = []
    for entity in (1, 2):
        for year in range(2018, 2024):
            for month in range(1, 13):
                flow = None if rnd.random() < 0.1 else float(rnd.randint(-5, 100))
                rows.append(("life_insurance", entity, "Premium Income", dt.date(year, month, 1), flow))
    flows = spark.createDataFrame(
        rows, "sector string, entity_id long, account string, Periode date, flow double")
    got = seasonal_forecast(flows, 2024, history_years=3).toPandas()

    pdf = pd.DataFrame(rows, columns=["sector", "entity_id", "account", "Periode", "flow"])
    pdf["year"] = [p.year for p in pdf.Periode]
    pdf["month"] = [p.month for p in pdf.Periode]
    hist = pdf[(pdf.year >= 2021) & (pdf.year < 2024)].dropna(subset=["flow"])
    want = hist.groupby(["entity_id", "month"]).flow.agg(["mean", "count"]).reset_index()
    want["ytd"] = want.groupby("entity_id")["mean"].cumsum()
    got["month"] = [p.month for p in got.Periode]
    merged = got.merge(want, on=["entity_id", "month"])
    assert len(merged) == len(want) == len(got)
    assert merged.flow_forecast.tolist() == pytest.approx(merged["mean"].tolist())
    assert merged.ytd_forecast.tolist() == pytest.approx(merged["ytd"].tolist())
    assert (merged.basis_years == merged["count"]).all()
    assert {p.year for p in got.Periode} == {2024}


def test_same_forecast_for_monthly_quarterly_and_half_yearly_filers(spark, scratch):
    """Made-up insurers of all sectors with a premium of 1200 a year, however often they file."""
    lines, number = [], 0
    for sector in SECTORS:
        for every in (1, 3, 6):
            number += 1
            for year in (2021, 2022, 2023):
                months = [100.0 * m if m % every == 0 else None for m in range(1, 13)]
                lines.append((number * 10000 + year, 1, number, sector, "income", f"{year}-12-31",
                              "Premium Income", *months, dt.datetime(year + 1, 1, 20)))
    spark.createDataFrame(lines, STATEMENT_LINES_SCHEMA).write.parquet(f"{scratch}/statement_lines.parquet")
    spark.createDataFrame([(1, "income", None, "Premium Income", "Premium Income", "canonical", 1, 1)],
                          ACCOUNT_CHART_SCHEMA).write.parquet(f"{scratch}/account_chart.parquet")
    got = account_forecast(spark, scratch).toPandas()
    assert len(got) == 12 * 12
    assert got.flow_forecast.tolist() == pytest.approx([100.0] * len(got))
    december = got[[p.month == 12 for p in got.Periode]]
    assert december.ytd_forecast.tolist() == pytest.approx([1200.0] * 12)
