"""Command line: run a batch job or the streaming ingest.

    python -m premia panels  SOURCE_DIR OUT_DIR
    python -m premia ingest  SOURCE_DIR OUT_DIR
    python -m premia upsert  SOURCE_DIR CURRENT_TABLE
    python -m premia fold    CURRENT_TABLE
    python -m premia stream  LANDING_PATH CURRENT_TABLE QUARANTINE_TABLE CHECKPOINT_DIR
    python -m premia follow  SOURCE_DIR LANDING_PATH MAINTAINED_TABLE CHECKPOINT_DIR

Under spark-submit the session takes the cluster's settings; run with plain
``python`` it is a local session.  Each job replaces only its own outputs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from premia.operators.ingest import clean_lines
from premia.operators.upsert import fold_current_table, upsert_lines
from premia.plans.landing import ingest_statements
from premia.plans.panels import write_panels
from premia.sources.tables import read_account_chart, read_statement_lines
from premia.streaming.jobs import start_filing_stream, start_panel_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="premia", description=__doc__.split("\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    p = jobs.add_parser("panels", help="combined, life and non-life panel tables")
    p.add_argument("source_dir")
    p.add_argument("out_dir")
    p = jobs.add_parser("ingest", help="cleaned lines and the quarantine")
    p.add_argument("source_dir")
    p.add_argument("out_dir")
    p = jobs.add_parser("upsert", help="add landed lines to a current-lines table")
    p.add_argument("source_dir")
    p.add_argument("current_table")
    p = jobs.add_parser("fold", help="leave superseded submissions behind in a current-lines table")
    p.add_argument("current_table")
    p = jobs.add_parser("stream", help="stream landed line files into the current-lines table")
    p.add_argument("landing_path")
    p.add_argument("current_table")
    p.add_argument("quarantine_table")
    p.add_argument("checkpoint_dir")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p = jobs.add_parser("follow", help="keep panels and trends current with landed line files")
    p.add_argument("source_dir", help="where the chart of accounts is")
    p.add_argument("landing_path")
    p.add_argument("maintained_table")
    p.add_argument("checkpoint_dir")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"premia-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.job == "panels":
        for name, path in write_panels(spark, args.source_dir, args.out_dir).items():
            print(f"{name}\t{path}")
    elif args.job == "ingest":
        for name, path in ingest_statements(spark, args.source_dir, args.out_dir).items():
            print(f"{name}\t{path}")
    elif args.job == "upsert":
        upsert_lines(spark, clean_lines(read_statement_lines(spark, args.source_dir)),
                     args.current_table)
    elif args.job == "fold":
        fold_current_table(spark, args.current_table)
    else:
        if args.job == "follow":
            query = start_panel_stream(spark, args.landing_path, read_account_chart(spark, args.source_dir),
                                       args.maintained_table, args.checkpoint_dir, args.max_files_per_trigger)
        else:
            query = start_filing_stream(spark, args.landing_path, args.current_table,
                                        args.quarantine_table, args.checkpoint_dir,
                                        args.max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


if __name__ == "__main__":
    main()
