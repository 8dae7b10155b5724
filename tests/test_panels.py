"""Panel and indicator rules on small series built here."""

import datetime as dt

import pytest

from compare import data_dir
from premia.functions.accounts import AccountChart
from premia.plans import inputs, panels
from premia.plans.panels import panel_from_long


@pytest.fixture(scope="module")
def chart(spark):
    return AccountChart.load(spark, data_dir("sf0.001") + "/account_chart.parquet")


def long_rows(spark, amounts):
    rows = []
    for account, (statement, values) in amounts.items():
        for i, v in enumerate(values):
            rows.append(("life_insurance", 7, statement, account, dt.date(2018, i + 1, 1),
                         None if v is None else float(v)))
    return spark.createDataFrame(
        rows, "sector string, entity_id long, statement string, account string, "
              "Periode date, value double")


def test_return_on_assets_and_equity(spark, chart):
    long = long_rows(spark, {
        "Income (Loss) Before Tax": ("income", [10 * (i + 1) for i in range(12)]),
        "Total Assets": ("balance", [1000] * 12),
        "Total Equities": ("balance", [500] * 12),
        "Cash and Bank": ("balance", [10] * 12),
        "Time Deposit": ("balance", [5] * 12),
        "Total Payable": ("balance", [0] * 12),
    })
    panel = panel_from_long(long, ["sector", "entity_id"], chart)
    dec = panel.where("Periode = date'2018-12-01'").collect()[0]
    assert dec["roa"] == pytest.approx(0.065)
    assert dec["roe"] == pytest.approx(0.13)
    # A zero denominator gives NULL, not an error or infinity.
    assert dec["liquid_cover"] is None
    # Accounts never reported stay NULL and so do indicators that need them.
    assert dec["loss_rate"] is None
    nov = panel.where("Periode = date'2018-11-01'").collect()[0]
    assert nov["roa"] is None


def test_panel_columns_in_order(spark, chart):
    long = long_rows(spark, {"Total Assets": ("balance", [1.0] * 12)})
    cols = panel_from_long(long, ["sector", "entity_id"], chart).columns
    assert cols[:4] == ["sector", "entity_id", "Periode", "year"]
    assert cols[4] == "cash_and_bank" and cols[12] == "premium_income"
    assert cols.index("d_total_assets") < cols.index("roll_total_assets") < cols.index(
        "growth_total_assets") < cols.index("d_total_investment")
    assert cols[-13:][0] == "roa" and cols[-1] == "premium_to_claim_and_ga"
    assert "d_general_and_admin_expenses" in cols


def test_panel_job_writes_three_consistent_tables(spark, tmp_path):
    from compare import diff_frames
    from premia.functions.indicators import INDICATORS
    from premia.plans import panels

    source = data_dir("odd")
    paths = panels.write_panels(spark, source, str(tmp_path / "out"))
    combined = spark.read.parquet(paths[panels.COMBINED_TABLE])
    want = panels.combined_panel(spark, source)
    key = ["sector", "entity_id", "Periode"]
    assert diff_frames(combined.select(*want.columns).toPandas(), want.toPandas(), key) == []
    for sector, name, direct in (("life_insurance", panels.LIFE_TABLE, panels.life_panel),
                                 ("non_life_insurance", panels.NON_LIFE_TABLE,
                                  panels.non_life_panel)):
        table = spark.read.parquet(paths[name])
        assert not set(INDICATORS) & set(table.columns)
        assert table.select("sector").distinct().collect() == [(sector,)]
        expected = direct(spark, source)
        assert diff_frames(table.select(*expected.columns).toPandas(), expected.toPandas(),
                           key) == []


def test_totals_of_every_level_equal_direct_sums(spark):
    source = data_dir("sf0.001")
    panel = panels.group_totals(spark, source).toPandas()
    single = panels.combined_panel(spark, source).toPandas()
    group_of = {r.entity_id: r.group_id for r in inputs.insurers(spark, source).collect()}
    single["unit"] = [f"group {group_of[e]}" if group_of.get(e) else f"insurer {e}" for e in single.entity_id]
    panel["unit"] = [f"insurer {int(e)}" if e == e and e is not None else f"group {int(g)}" if g == g and g is not None
                     else None for g, e in zip(panel.group_id, panel.entity_id)]
    for level, by in (("market", []), ("sector", ["sector"]), ("group", ["unit"]), ("insurer", ["sector", "entity_id"])):
        got = panel[panel.level == level].groupby([*by, "Periode"])["total_assets"].agg(["sum", "size"])
        want = single.groupby([*by, "Periode"])["total_assets"].sum()
        assert (got["size"] == 1).all() and len(got) == len(want)
        assert (got["sum"].sort_index() == want.sort_index()).all()
    assert panel[panel.level == "group"].unit.str.startswith("insurer").any()
    assert panel[panel.level == "group"].unit.str.startswith("group").any()
    sectors = panel[panel.level == "sector"].set_index(["sector", "Periode"])["loss_rate"].dropna()
    direct = panels.sector_panel(spark, source).toPandas().set_index(["sector", "Periode"])["loss_rate"].dropna()
    assert sectors.sort_index().round(9).equals(direct.sort_index().round(9)) and len(direct)
