"""Streaming ingest: split input, restarts and a replayed batch give the batch results."""

import os

from compare import data_dir
from premia.operators.ingest import clean_lines, rejected_lines
from premia.operators.upsert import current_lines, read_current_table
from premia.functions.dates import utc_date
from premia.sources.tables import read_statement_lines
from premia.streaming import jobs
from pyspark.sql import functions as F


def land_files(spark, folder, parts):
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch_{i:02d}"))


def move_in(folder, landing, names):
    for name in names:
        src = os.path.join(folder, name)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{name}-{f}"))


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_filing_stream(spark, landing, work):
    q = jobs.start_filing_stream(spark, landing, os.path.join(work, "current"),
                                 os.path.join(work, "quarantine"), os.path.join(work, "cp"),
                                 max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


def test_filing_stream_restarts_without_loss_or_duplicates(spark, scratch):
    raw = read_statement_lines(spark, data_dir("sf0.001"))
    staged, landing, work = (os.path.join(scratch, d) for d in ("staged", "landing", "work"))
    os.makedirs(landing)
    # Later parts first, so older submissions often arrive after newer ones.
    land_files(spark, staged, list(reversed(raw.randomSplit([1.0] * 4, seed=3))))
    move_in(staged, landing, ["batch_00", "batch_01"])
    run_filing_stream(spark, landing, work)
    move_in(staged, landing, ["batch_02", "batch_03"])
    run_filing_stream(spark, landing, work)
    drop_last_commit(os.path.join(work, "cp"))    # the last batch is applied again
    run_filing_stream(spark, landing, work)

    want = sorted(tuple(r) for r in current_lines(clean_lines(raw)).collect())
    got = sorted(tuple(r) for r in read_current_table(spark, os.path.join(work, "current")).collect())
    assert got == want
    q_want = sorted(tuple(r) for r in rejected_lines(raw).collect())
    q_got = sorted(tuple(r) for r in jobs.read_quarantine(spark, os.path.join(work, "quarantine"))
                   .select(*rejected_lines(raw).columns).collect())
    assert q_got == q_want


def test_submission_counts_stream(spark, scratch):
    raw = read_statement_lines(spark, data_dir("sf0.001"))
    staged, landing, work = (os.path.join(scratch, d) for d in ("staged", "landing", "work"))
    os.makedirs(landing)
    # Every row twice: a second delivery of the same lines must not count again.
    land_files(spark, staged, raw.randomSplit([1.0] * 3, seed=5) + [raw])
    move_in(staged, landing, ["batch_00", "batch_01", "batch_02", "batch_03"])
    keys, cp = (os.path.join(work, d) for d in ("keys", "cp"))
    for _ in range(2):
        q = jobs.start_count_stream(spark, landing, keys, cp, max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None
        drop_last_commit(cp)
    want = (raw.select(utc_date(F.col("submitted_at")).alias("day"), "sector", "statement",
                       "filing_id", "line_no").distinct()
            .groupBy("day", "sector", "statement")
            .agg(F.countDistinct("filing_id").alias("filings"), F.count("*").alias("lines")))
    got = jobs.read_submission_counts(spark, keys)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_clean_source_beside_another_folder(spark, scratch):
    """No rejected line gives an empty quarantine; a folder with a longer name is not read."""
    from premia.sources.tables import STATEMENT_LINES_SCHEMA
    from premia.streaming.jobs import streaming_quarantine
    row = (1, 1, 5, "life_insurance", "income", "2021-12-31", "Taxes", *[1.0] * 12, None)
    bad = (2, 1, 5, "life_insurance", "income", None, "Taxes", *[1.0] * 12, None)
    for name, line in (("statement_lines.parquet", row), ("statement_lines.parquet_old", bad)):
        spark.createDataFrame([line], STATEMENT_LINES_SCHEMA).write.parquet(f"{scratch}/{name}")
    assert streaming_quarantine(spark, scratch).count() == 0
