"""Quality rules whose limits follow the documents' own language and source.

Each text is measured once.  Texts too short, or mostly made of repeated word
runs, fail a base rule.  For the others, three shares are summarised per
language and source in mergeable quantile sketches (Spark's KLL sketches),
built before the shuffle, so that a source with a third of all rows is no hot
key.  A share fails when it lies further above the middle of its group than
``FENCE`` times the group's spread from the lower quartile to the median.  Up
to half of a group can be junk before it moves these two quantiles.  A group
with few documents takes the merged sketch of its language.

Nulls: a null text has no words and fails the base rule; null languages and
sources form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.texts import utf8_values
from premia.session import new_work_dir
from premia.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
FENCE = 3.0
MIN_GROUP = 100
#: Share, and the least spread it is given: below it, groups where nearly all
#: texts have the same value would reject any text that differs at all.
SHARES = {"symbol_share": 0.015, "duplicate_line_share": 0.15, "repeated_word_share": 0.15}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text has twice or more."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True,
                                  return_counts=True)
    again = times[windows] > 1
    covered = np.zeros(len(words), bool)
    for offset in range(3):
        covered[offset:len(words) - 2 + offset] |= again
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one text; bytes.split() parts at ASCII white space."""
    words = text.split()
    letters = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(letters.decode("utf-8", "replace")),
            len(letters) - len(letters.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([measure(text) for text in utf8_values(batch.column("text"))],
                        np.int64).reshape(-1, len(MEASURES))
        kept = [batch.column(name) for name in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays(
            kept + [pa.array(rows[:, i]) for i in range(len(MEASURES))],
            ["doc_id", "lang", "source", *MEASURES])


def measured(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source, the measures, their shares and ``base_failed``."""
    schema = "doc_id bigint, lang string, source string, " + ", ".join(
        f"{name} bigint" for name in MEASURES)
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", "text")
            .mapInArrow(_measure_batches, schema))

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return rows.select(
        "*", share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .alias("base_failed"))


def limits(measures: DataFrame) -> DataFrame:
    """Per language and source, the highest accepted value of each share."""
    by_source = (measures.where("not base_failed").groupBy("lang", "source")
                 .agg(F.count(F.lit(1)).alias("documents"),
                      *[F.kll_sketch_agg_double(name).alias(name) for name in SHARES]))
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in SHARES])
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))

    def limit(name: str, least_spread: float) -> Column:
        sketch = (F.when(F.col("documents") >= MIN_GROUP, F.col(name))
                  .otherwise(F.col(f"lang_{name}")))
        quartile, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
                            for rank in (0.25, 0.5))
        return middle + FENCE * F.greatest(middle - quartile, F.lit(least_spread))

    return both.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"),
                       *[limit(name, least).alias(f"max_{name}") for name, least in SHARES.items()])


def quality_verdicts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The measures of every document with its group's limits and ``kept``.

    Measures and limits are written to the run's work folder first: texts are
    measured once, and a task that runs again sees the same limits."""
    work = new_work_dir(spark, "quality")
    measured(documents).write.parquet(f"{work}/measures")
    measures = spark.read.parquet(f"{work}/measures")
    limits(measures).write.parquet(f"{work}/limits")
    found = spark.read.parquet(f"{work}/limits")
    joined = measures.join(found, F.col("lang").eqNullSafe(F.col("limit_lang"))
                           & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    within = ~F.col("base_failed")
    for name in SHARES:
        within &= F.col(name) <= F.col(f"max_{name}")
    return (joined.withColumn("kept", F.coalesce(within, F.lit(False)))
            .drop("limit_lang", "limit_source"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return quality_verdicts(spark, documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *[f"max_{name}" for name in SHARES])
