"""Cutting byte spans out of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.texts import utf8_values

#: Stands for a null doc_id, after all others.
LAST_ID = 2**63 - 1
#: What spans and texts are joined by.
KEYS = ["doc_id", "text_key"]
CUT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def merged_runs(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the spans; touching spans make one run."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]][:len(starts)])
    last = np.r_[first[1:], len(starts)][:len(first)] - 1
    return starts[first], reach[last]


def cut(text: bytes, starts: np.ndarray, stops: np.ndarray, least: int = 1) -> tuple[int, int, int, bytes]:
    """Length, bytes removed, maximal runs removed, and what is left of ``text``.

    Runs of fewer than ``least`` bytes stay."""
    starts, stops = merged_runs(starts, stops)
    long_enough = stops - starts >= least
    starts, stops = starts[long_enough], stops[long_enough]
    edges = [0, *np.column_stack([starts, stops]).ravel().tolist(), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return len(text), len(text) - len(kept), len(starts), kept


def _cut_batches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch.column("doc_id"), utf8_values(batch.column("text")),
                                       batch.column("spans")):
            ends = (np.array([]).reshape(0, 2).astype(int) if not spans.is_valid else
                    np.column_stack([spans.values.field(0), spans.values.field(1)]))
            rows.append((doc_id.as_py(), *cut(text, ends[:, 0], ends[:, 1], least)))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def keyed_texts(documents: DataFrame) -> DataFrame:
    """doc_id, never null, text_key and text: one form, so that a plan which joins texts
    by these keys twice moves them once.

    Rows may share a doc_id, or have none; text_key tells those with different texts apart."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                            F.xxhash64(text).alias("text_key"), text.alias("text"))


def without_spans(documents: DataFrame, spans: DataFrame, least: int = 1) -> DataFrame:
    """Every document without its ``spans`` (doc_id, text_key, start, stop in UTF-8 bytes).

    Spans may overlap, and runs of them shorter than ``least`` bytes stay; theirs is LAST_ID where a doc_id is null.  Gives n_bytes,
    n_removed, n_spans (maximal removed runs) and ``kept``, the remaining bytes,
    which can end inside a character."""
    by_document = spans.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return (keyed_texts(documents).join(by_document, KEYS, "left")
            .select("doc_id", "text", "spans").mapInArrow(lambda batches: _cut_batches(batches, least), CUT)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID))))
