"""Physical plans: no Python in the hot path, filters reach the scan, one shuffle for the windows."""

import io
from contextlib import redirect_stdout

from compare import data_dir
from premia.plans import filings, indicators, inputs, panels, reports, supervision


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_panel_plan(spark):
    text = plan_text(panels.combined_panel(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text
    pushed = [line for node in text.split("\n\n") if "statement_lines.parquet" in node
              for line in node.splitlines() if line.startswith("PushedFilters:")]
    # The sector and the report-date range both reach the line scans.
    assert any("In(sector, [life_insurance,non_life_insurance])" in line
               and "GreaterThanOrEqual(report_date,2018-01-01)" in line
               and "LessThan(report_date,2024-01-01)" in line for line in pushed)
    assert all("GreaterThanOrEqual(report_date,2018-01-01)" in line for line in pushed)
    # The windows and the account pivot share the exchange on the series key.
    assert text.count("hashpartitioning(sector") >= 1
    assert "SinglePartition" not in text
    # Years become months after the exchange on the series key, not before it.
    tree = text[:text.index("(1)")]
    assert tree.index("Generate") < tree.index("Exchange")


def test_series_scan_prunes_columns(spark):
    text = plan_text(reports.year_end_account_list(spark, data_dir("sf0.001")))
    for line in text.splitlines():
        if line.startswith("ReadSchema:") and "filing_id" in line:
            assert "Januari" not in line


def shuffles_lines(df):
    """Whether statement lines go from a scan into a shuffle without being aggregated first."""
    below_exchange = False
    for node in plan_text(df, "simple").splitlines():
        if "Exchange" in node:
            below_exchange = True
        elif "Aggregate" in node:
            below_exchange = False
        elif "FileScan" in node and "Account#" in node and below_exchange:
            return True
    return False


def test_filing_views_shuffle_filings_not_lines(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        source = data_dir("sf0.001")
        assert not shuffles_lines(filings.sector_mismatch(spark, source))
        assert not shuffles_lines(filings.filing_coverage(spark, source))
        assert not shuffles_lines(filings.silent_insurers(spark, source))
        assert not shuffles_lines(filings.insurer_directory(spark, source))
        assert not shuffles_lines(filings.reporting_calendar(spark, source))
        assert not shuffles_lines(supervision.reporting_streaks(spark, source))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_current_lines_are_shuffled_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(reports.monthly_long_values(spark, data_dir("sf0.001")), "simple")
        assert not any("Exchange" in node and "Januari" in node for node in text.splitlines())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_restated_months_become_rows_after_the_last_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(filings.restated_months(spark, data_dir("sf0.001")), "simple")
        assert text.index("Generate") < text.index("Exchange")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_unit_breaks_shuffle_one_amount_of_a_line(spark):
    text = plan_text(supervision.unit_breaks(spark, data_dir("sf0.001")))
    shuffles = [node for node in text.split("\n\n") if "Exchange" in node.splitlines()[0]]
    assert shuffles and not any("Januari" in node for node in shuffles)


def test_group_totals_shuffle_years_not_months(spark):
    text = plan_text(panels.group_totals(spark, data_dir("sf0.001")))
    shuffles = [node for node in text.split("\n\n") if "Exchange" in node.splitlines()[0]]
    assert shuffles and not any("Periode" in node for node in shuffles)


def test_filings_come_from_one_scan(spark):
    text = plan_text(filings.reporting_calendar(spark, data_dir("sf0.001")), "simple")
    assert sum("FileScan" in node and "Account#" in node for node in text.splitlines()) == 1


def test_year_end_accounts_are_grouped_and_judged_in_one_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(reports.december_conflicts(spark, data_dir("sf0.001")), "simple")
        assert text.count("Exchange hashpartitioning(sector") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_chosen_accounts_carry_amounts(spark):
    source = data_dir("sf0.001")
    lines = inputs.current(spark, source)
    chosen = inputs.current(spark, source, amounts_of=["Total Assets"])
    assert chosen.columns == lines.columns and chosen.count() == lines.count()
    filed = [r.account for r in chosen.where("Desember is not null").select("account").distinct().collect()]
    assert filed == ["Total Assets"]
    assets = "account = 'Total Assets'"
    assert chosen.where(assets).exceptAll(lines.where(assets)).isEmpty()


def test_balance_series_shuffle_years_and_find_series_without_lines(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(reports.balance_series_wide(spark, data_dir("sf0.001")), "simple")
        assert not any("Exchange" in node and "Periode" in node for node in text.splitlines())
        # One scan finds the latest submissions and the series, or is repeated for both; the
        # amounts are the only lines that are shuffled one by one.
        line_scans = [node for node in text.splitlines() if "FileScan" in node and "Account#" in node]
        assert sum("Januari" in node for node in line_scans) == 1
        assert text.count("LeftSemi") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_market_concentration_reads_amounts_of_income_statements_only(spark):
    text = plan_text(indicators.market_hhi(spark, data_dir("sf0.001")))
    scans = [node for node in text.split("\n\n") if "statement_lines.parquet" in node and "Januari" in node]
    assert scans and all("EqualTo(statement,income)" in node for node in scans)
