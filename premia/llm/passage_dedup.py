"""Removing every passage that an earlier document already has, byte by byte.

A byte goes when a string of ``PASSAGE`` bytes covers it that also starts in a
document with a smaller doc_id.  In suffix-array terms: a suffix whose longest
previous factor, its longest match with an earlier document, reaches that length.
Among suffixes in order, the best match is the previous or the next one that
comes from a smaller document; it reaches the length when no suffix in between
differs within it.  So each run of suffixes alike in their first ``PASSAGE`` bytes
keeps those of its first document, and marks the others.

No task could hold the suffix array of all texts, and suffixes must only meet
those they may match.  The least hash of any short substring of a passage is
the same wherever the passage stands, and serves as its address:

1. Documents that equal an earlier one are found by digest, removed whole, and
   need no suffixes.
2. Only addresses and text keys are shuffled, to find the addresses that several
   different texts have.
3. The stretches of text that have such an address follow, once for each text, and
   each task puts its suffixes in order.

Null texts are empty.  A null doc_id comes after all others; rows with one doc_id
do not match each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.llm.spans import KEYS, keyed_texts, without_spans
from premia.llm.steps import written
from premia.llm.texts import utf8_values
from premia.session import new_work_dir
from premia.sources.tables import table_path

PASSAGE = 50
#: Length of the hashed substrings, a power of two.
SUBSTRING = 16
#: Suffixes that a task orders at a time.
ORDERED = 500_000
#: Texts that a task remembers, so that copies among them send their addresses once.
REMEMBERED_TEXTS = 1_000_000
BYTE_VALUES = np.random.default_rng(20240611).integers(0, 2**64, 256, dtype=np.uint64)
MULTIPLIER = 0x9E3779B97F4A7C15


def addresses(text: bytes) -> np.ndarray:
    """For each place where a passage starts, the least hash of its substrings."""
    if len(text) < PASSAGE:
        return np.array([], np.uint64)
    hashes, factor, span = BYTE_VALUES[np.frombuffer(text, np.uint8)], MULTIPLIER, 1
    while span < SUBSTRING:
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
        factor, span = factor * factor % 2**64, span * 2
    least = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(MULTIPLIER)
    least ^= least >> np.uint64(29)
    covered, wanted = 1, PASSAGE - SUBSTRING + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def _address_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct addresses."""
    sent: set[int] = set()
    for batch in batches:
        own, text_keys = [np.array([], np.uint64)], []
        for text_key, text in zip(batch.column("text_key").to_pylist(), utf8_values(batch.column("text"))):
            if text_key in sent:
                continue
            if len(sent) >= REMEMBERED_TEXTS:
                sent.clear()
            sent.add(text_key)
            own.append(np.unique(addresses(text)))
            text_keys.append(text_key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(own).view(np.int64)),
             pa.array(np.repeat(np.array(text_keys, np.int64), [len(a) for a in own[1:]]))],
            ["address", "text_key"])


def _stretch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of passages whose address is among the document's ``shared`` ones."""
    for batch in batches:
        address, doc_ids, text_keys, starts, stretches = [], [], [], [], []
        for doc_id, text_key, text, shared in zip(*(batch.column(key) for key in KEYS),
                                                  utf8_values(batch.column("text")), batch.column("shared")):
            own = addresses(text).view(np.int64)
            if not len(own):
                continue
            start = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            stop = np.r_[start[1:], len(own)] + PASSAGE - 1
            met = np.isin(own[start], shared.values.to_numpy())
            address.append(own[start[met]])
            doc_ids.append(np.full(met.sum(), doc_id.as_py()))
            text_keys.append(np.full(met.sum(), text_key.as_py()))
            starts.append(start[met].astype(np.int32))
            stretches += [text[a:b] for a, b in zip(start[met].tolist(), stop[met].tolist())]
        if stretches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(address)), pa.array(np.concatenate(doc_ids)),
                 pa.array(np.concatenate(starts)), pa.array(stretches, pa.binary()),
                 pa.array(np.concatenate(text_keys))],
                ["address", "doc_id", "start", "stretch", "text_key"])


def later_suffixes(suffixes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes have a previous factor of full length, and the first of each run.

    ``suffixes`` are their first PASSAGE bytes, in rising order of document."""
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    begins = np.r_[True, ordered[1:] != ordered[:-1]]
    first = order[begins]
    earliest = doc_ids[first][np.cumsum(begins) - 1]
    later = np.empty(len(order), bool)
    later[order] = doc_ids[order] > earliest
    return later, first


def _span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from stretches in order of address and document."""
    seen, seen_ids, seen_address = np.array([], f"S{PASSAGE}"), np.array([], np.int64), None
    for batch in batches:
        address, doc_ids, starts = (batch.column(i).to_numpy() for i in range(3))
        text_keys = batch.column("text_key").to_numpy()
        texts = [value.as_py() for value in batch.column("stretch")]
        counts = np.array([len(t) for t in texts], int) - PASSAGE + 1
        slices = np.cumsum(counts) // ORDERED
        for number in np.unique(slices):
            own = np.flatnonzero(slices == number)
            joined = np.frombuffer(b"".join(texts[own[0]:own[-1] + 1]), np.uint8)
            size = counts[own]
            row = np.repeat(np.arange(len(own)), size)
            within = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            begin = np.cumsum(size + PASSAGE - 1) - (size + PASSAGE - 1)
            suffixes = np.ascontiguousarray(
                sliding_window_view(joined, PASSAGE)[begin[row] + within]).view(f"S{PASSAGE}").ravel()
            if seen_address != address[own[0]]:
                seen, seen_ids = seen[:0], seen_ids[:0]
            every, every_id = np.r_[seen, suffixes], np.r_[seen_ids, doc_ids[own][row]]
            later, first = later_suffixes(every, every_id)
            # The last address may go on in the next slice.
            seen_address = address[own[-1]]
            last = np.r_[np.full(len(seen), address[own[0]]), address[own][row]][first] == seen_address
            keep = np.sort(first[last])
            later = np.flatnonzero(later[len(seen):])
            seen, seen_ids = every[keep], every_id[keep]
            if not len(later):
                continue
            place = starts[own][row[later]] + within[later]
            gap = np.r_[True, (row[later][1:] != row[later][:-1]) | (place[1:] != place[:-1] + 1)]
            begins = np.flatnonzero(gap)
            ends = np.r_[begins[1:], len(later)] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids[own][row[later[begins]]]), pa.array(place[begins].astype(np.int32)),
                 pa.array((place[ends] + PASSAGE).astype(np.int32)),
                 pa.array(text_keys[own][row[later[begins]]])], ["doc_id", "start", "stop", "text_key"])


def repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Spans (doc_id, text_key, start, stop in bytes) that earlier documents have; they may overlap."""
    work = new_work_dir(spark, "passages")
    rows = keyed_texts(documents)
    digests = rows.select(*KEYS, F.sha2("text", 256).alias("digest"),
                          F.octet_length("text").alias("stop"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = written(digests.join(firsts, "digest").where(f"doc_id > first and stop >= {PASSAGE}")
                     .select(*KEYS, F.lit(0).alias("start"), "stop"), f"{work}/copies")
    searched = digests.join(copies, KEYS, "left_anti").select(*KEYS).distinct()
    of_address = Window.partitionBy("address")
    shared = (rows.select("text_key", "text").mapInArrow(_address_batches, "address bigint, text_key bigint")
              .withColumn("least", F.min("text_key").over(of_address))
              .withColumn("most", F.max("text_key").over(of_address)).where("least < most")
              .groupBy("text_key").agg(F.collect_set("address").alias("shared"))
              .join(searched, "text_key"))
    shared = written(shared, f"{work}/shared")
    stretches = rows.join(shared, KEYS).select(*KEYS, "text", "shared").mapInArrow(
        _stretch_batches, "address bigint, doc_id bigint, start int, stretch binary, text_key bigint")
    spans = (stretches.repartition("address").sortWithinPartitions("address", "doc_id")
             .mapInArrow(_span_batches, "doc_id bigint, start int, stop int, text_key bigint"))
    return spans.unionByName(copies)


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size without the passages of earlier ones, and a digest of the rest."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return (without_spans(documents, repeated_passages(spark, documents))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
