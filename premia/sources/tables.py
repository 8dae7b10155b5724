"""Readers for the landed source tables, each with a declared schema.

Every reader takes the directory that holds the Parquet tables; nothing here
names a fixed location.  Declaring the schema avoids a schema-inference pass
over the files and makes a drifted file fail loudly instead of silently
changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from premia.functions.accounts import MONTH_COLUMNS, AccountChart

STATEMENT_LINES = "statement_lines"
INSURERS = "insurers"
INSURER_STATUS = "insurer_status"
CAPITAL_RETURNS = "capital_returns"
ACCOUNT_CHART = "account_chart"

# Raw statement lines as landed: report_date and Account are the filed texts.
STATEMENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("filing_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("entity_id", T.LongType(), True),
        T.StructField("sector", T.StringType(), True),
        T.StructField("statement", T.StringType(), True),
        T.StructField("report_date", T.StringType(), True),
        T.StructField("Account", T.StringType(), True),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in MONTH_COLUMNS]
    + [T.StructField("submitted_at", T.TimestampType(), True)]
)

INSURERS_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType(), True),
    T.StructField("entity_name", T.StringType(), True),
    T.StructField("sector", T.StringType(), True),
    T.StructField("group_id", T.LongType(), True),
    T.StructField("licence_no", T.StringType(), True),
    T.StructField("registered_on", T.DateType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

INSURER_STATUS_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType(), True),
    T.StructField("entity_id", T.LongType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("effective_on", T.DateType(), True),
    T.StructField("report_every", T.IntegerType(), True),
    T.StructField("recorded_at", T.TimestampType(), True),
])

CAPITAL_RETURNS_SCHEMA = ("return_id bigint, entity_id bigint, as_of date, available double, minimum double, "
                          "charges array<struct<risk: string, amount: double>>, submitted_at timestamp")


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (``name.parquet``, file or folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_statement_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(STATEMENT_LINES_SCHEMA).parquet(table_path(source_dir, STATEMENT_LINES))


def read_insurers(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(INSURERS_SCHEMA).parquet(table_path(source_dir, INSURERS))


def read_insurer_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of insurers' status and reporting interval."""
    return spark.read.schema(INSURER_STATUS_SCHEMA).parquet(table_path(source_dir, INSURER_STATUS))


def read_capital_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurers' quarterly capital returns, corrected ones included."""
    return spark.read.schema(CAPITAL_RETURNS_SCHEMA).parquet(table_path(source_dir, CAPITAL_RETURNS))


def read_account_chart(spark: SparkSession, source_dir: str) -> AccountChart:
    return AccountChart.load(spark, table_path(source_dir, ACCOUNT_CHART))
