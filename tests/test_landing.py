"""Landing and upsert rules on lines built here (made-up filings), plus batch independence."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from premia.functions.accounts import MONTH_COLUMNS
from premia.operators.ingest import LINE_COLUMNS, clean_lines, rejected_lines
from premia.operators.upsert import current_lines, read_current_table, upsert_lines
from premia.sources.tables import STATEMENT_LINES_SCHEMA, read_statement_lines

T0 = dt.datetime(2022, 1, 20, 8, 0, 0)


def raw(spark, rows):
    """Raw lines from (filing_id, line_no, entity_id, statement, report_date, Account,
    january amount, submitted_at) tuples; these are made-up filings for the test."""
    full = []
    for f, ln, e, st, rd, acc, jan, ts in rows:
        months = [jan] + [None] * 11
        full.append((f, ln, e, "life_insurance", st, rd, acc, *months, ts))
    return spark.createDataFrame(full, STATEMENT_LINES_SCHEMA)


def test_dates_labels_and_copies(spark):
    lines = raw(spark, [
        (1, 1, 10, "income", "2021-12-31", " Taxes ", 1.0, T0),
        (1, 1, 10, "income", "2021-12-31", " Taxes ", 1.0, T0),          # exact copy
        (1, 2, 10, "income", "2021-12-31", "\tTaxes", 2.0, T0),           # tab is kept
        (1, 3, 10, "income", "2021-12-31", None, 3.0, T0),                # filler
        (1, 4, 10, "income", "2021-12-31", "   ", 4.0, T0),               # filler
        (2, 1, 10, "income", "2021-12-31 00:00:00", "taxes", 5.0, T0),    # time part is fine
        (3, 1, 10, "income", "31/12/2021", "Taxes", 6.0, T0),
        (4, 1, 10, "income", "2021-12", "Taxes", 7.0, T0),
        (5, 1, 10, "income", None, "Taxes", 8.0, T0),
        (6, 1, 10, "income", "2021-02-30", None, 9.0, T0),                # bad date, filler
    ])
    landed = {(r["filing_id"], r["line_no"]): r for r in clean_lines(lines).collect()}
    assert sorted(landed) == [(1, 1), (1, 2), (2, 1)]
    assert landed[(1, 1)]["account"] == "Taxes"
    assert landed[(1, 2)]["account"] == "\tTaxes"
    assert landed[(2, 1)]["account"] == "taxes"
    assert landed[(2, 1)]["report_date"] == dt.date(2021, 12, 31)
    rejected = {(r["filing_id"], r["line_no"]): r["reason"] for r in rejected_lines(lines).collect()}
    assert rejected == {(3, 1): "bad_date", (4, 1): "bad_date", (5, 1): "missing_date",
                        (6, 1): "bad_date"}


def test_latest_submission_wins_whole_filing(spark):
    later = T0 + dt.timedelta(days=3)
    lines = clean_lines(raw(spark, [
        (11, 1, 10, "income", "2021-12-31", "Premium Income", 1.0, T0),
        (11, 2, 10, "income", "2021-12-31", "Taxes", 2.0, T0),
        (12, 1, 10, "income", "2021-12-31", "Premium Income", 3.0, later),
        (21, 1, 20, "income", "2021-12-31", "Premium Income", 4.0, T0),   # same time:
        (22, 1, 20, "income", "2021-12-31", "Premium Income", 5.0, T0),   # larger id wins
        (31, 1, 30, "balance", "2021-12-31", "Total Assets", 6.0, T0),    # other statement
    ]))
    got = sorted((r["filing_id"], r["line_no"]) for r in current_lines(lines).collect())
    assert got == [(12, 1), (22, 1), (31, 1)]


def test_upsert_is_independent_of_batches_order_and_replays(spark, scratch):
    landed = clean_lines(read_statement_lines(spark, data_dir("sf0.001"))).cache()
    want = sorted(tuple(r) for r in current_lines(landed).collect())
    parts = landed.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    for order, name in (([0, 1, 2, 3], "forward"), ([3, 2, 1, 0], "backward")):
        table = os.path.join(scratch, name)
        for i in order:
            upsert_lines(spark, parts[i], table)
        upsert_lines(spark, parts[order[-1]], table)          # a replayed batch
        got = sorted(tuple(r) for r in read_current_table(spark, table).collect())
        assert got == want
    landed.unpersist()


def test_landed_columns(spark):
    df = clean_lines(read_statement_lines(spark, data_dir("sf0.001")))
    assert df.columns == LINE_COLUMNS
    assert dict(df.dtypes)["report_date"] == "date"
    assert all(dict(df.dtypes)[m] == "double" for m in MONTH_COLUMNS)
    assert df.where(F.col("account") == "").count() == 0


def test_first_batch_without_usable_lines_then_one_with(spark, scratch):
    """A table that starts empty takes later batches."""
    from premia.operators.ingest import clean_lines
    from premia.operators.upsert import read_current_table, upsert_lines
    from premia.sources.tables import STATEMENT_LINES_SCHEMA
    row = [1, 1, 5, "life_insurance", "income", None, "Taxes", *[1.0] * 12, None]
    table = f"{scratch}/current"
    for date, expected in ((None, 0), ("2021-12-31", 1)):
        row[5] = date
        upsert_lines(spark, clean_lines(spark.createDataFrame([tuple(row)], STATEMENT_LINES_SCHEMA)), table)
        assert read_current_table(spark, table).count() == expected
