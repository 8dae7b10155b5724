"""Panels and trends that follow the filings equal those built from all lines at once."""

import os
from random import Random

from compare import data_dir
from premia.operators import buckets
from premia.operators.ingest import clean_lines
from premia.plans import inputs, maintained, trends
from premia.plans.panels import combined_panel
from premia.sources.tables import read_statement_lines
from premia.streaming import jobs
from test_streaming import drop_last_commit, land_files, move_in


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_any_split_and_order_equals_a_rebuild(spark, scratch):
    source, table = data_dir("odd"), f"{scratch}/table"
    chart, lines = inputs.chart(spark, source), clean_lines(read_statement_lines(spark, source))
    # By line, so that filings arrive in pieces; the first part comes again at the end.
    parts = lines.randomSplit([1.0] * 3, seed=8)
    for part in [*reversed(parts), parts[0]]:
        written = maintained.add_filings(spark, part, chart, table, 16)
    assert written == []
    assert rows_of(maintained.read_panel(spark, table, chart)) == rows_of(combined_panel(spark, source))
    assert rows_of(maintained.newest_trends(spark, table, chart)) == rows_of(trends.tracked_trends(spark, source))


def filing(filing_id, entity, year, amount, submitted, sector="life_insurance"):
    return (filing_id, 1, entity, sector, "balance", f"{year}-12-31", "Total Assets", *[amount] * 12, submitted)


def test_only_what_changes_is_written_and_sent(spark, scratch):
    from datetime import datetime
    from premia.sources.tables import STATEMENT_LINES_SCHEMA
    chart, table = inputs.chart(spark, data_dir("odd")), f"{scratch}/table"

    def add(*filings):
        lines = spark.createDataFrame(list(filings), STATEMENT_LINES_SCHEMA)
        return maintained.add_filings(spark, clean_lines(lines), chart, table)

    def last_sent():
        newest = buckets.complete_versions(spark, table)[-1]
        return maintained.sent_trends(spark, table, chart).where(f"version = '{newest}'").collect()

    day = [datetime(2022, 2, i) for i in range(1, 9)]
    first = add(*[filing(i, i, 2020, 5.0, day[3]) for i in range(1, 201)])
    assert len(first) > 100 and len(last_sent()) == 200 * 72
    assert add(filing(300, 7, 2020, 4.0, day[2])) == []            # older than the one there
    changed = add(filing(301, 7, 2020, 6.0, day[5]), filing(8, 8, 2020, 5.0, day[3]))
    assert len(changed) == 1
    sent = last_sent()
    # Growth takes the last known amount on, so the year after is corrected too.
    assert {r.entity_id for r in sent} == {7} and {r.Periode.year for r in sent} == {2020}
    add(filing(302, 7, 2019, 3.0, day[5]))
    assert {r.Periode.year for r in last_sent()} == {2019, 2020}
    # A report filed anew under another sector ends the series that it was in.
    add(filing(303, 7, 2020, 6.0, day[6], "reassurance"), filing(304, 7, 2019, 6.0, day[6], "reassurance"))
    assert all(r.gone for r in last_sent()) and len(last_sent()) == 72
    assert maintained.newest_trends(spark, table, chart).where("entity_id = 7").isEmpty()
    assert maintained.read_panel(spark, table, chart).count() == 199 * 72


def test_other_months_leave_one_row_a_filing(spark, scratch):
    from datetime import datetime
    from premia.operators.upsert import landed_schema
    from premia.sources.tables import STATEMENT_LINES_SCHEMA
    chart, table = inputs.chart(spark, data_dir("odd")), f"{scratch}/table"
    june, december = ([(filing_id, line, 1, "life_insurance", "balance", date, label, *[5.0] * 12, datetime(2022, 2, 1))
                       for line, label in enumerate(["Total Assets", "Total Investment", "Cash"])]
                      for filing_id, date in ((1, "2020-06-30"), (2, "2020-12-31")))
    lines = clean_lines(spark.createDataFrame(june + december, STATEMENT_LINES_SCHEMA))
    maintained.add_filings(spark, lines, chart, table, 16)
    kept = buckets.read_part(spark, table, maintained.LINES, landed_schema(spark)).collect()
    assert sorted(r.filing_id for r in kept) == [1, 2, 2, 2]
    assert maintained.add_filings(spark, lines, chart, table, 16) == []


def test_an_update_that_stops_half_way_does_not_count(spark, scratch, monkeypatch):
    source, table = data_dir("odd"), f"{scratch}/table"
    chart, lines = inputs.chart(spark, source), clean_lines(read_statement_lines(spark, source))
    some = lines.where("entity_id % 4 = 0")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(buckets, "complete", stop)
        try:
            maintained.add_filings(spark, some, chart, table, 16)
        except RuntimeError:
            pass
    assert maintained.read_panel(spark, table, chart).isEmpty()
    assert maintained.sent_trends(spark, table, chart).isEmpty()
    assert maintained.add_filings(spark, some, chart, table, 16)
    assert not maintained.read_panel(spark, table, chart).isEmpty()


def test_stream_restarts_without_loss_or_repeats(spark, scratch):
    source = data_dir("odd")
    chart, raw = inputs.chart(spark, source), read_statement_lines(spark, source)
    staged, landing, table, checkpoint = (os.path.join(scratch, d) for d in ("staged", "landing", "table", "cp"))
    os.makedirs(landing)
    land_files(spark, staged, list(reversed(raw.randomSplit([1.0] * 2, seed=Random(4).randint(0, 99)))))
    for name in ("batch_00", "batch_01", None):
        if name:
            move_in(staged, landing, [name])
        else:
            drop_last_commit(checkpoint)          # the last batch is applied again
        query = jobs.start_panel_stream(spark, landing, chart, table, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    assert len(buckets.complete_versions(spark, table)) == 2
    assert rows_of(maintained.newest_trends(spark, table, chart)) == rows_of(trends.tracked_trends(spark, source))
