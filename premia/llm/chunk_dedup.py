"""Removing repeated passages by content-defined chunks.

A gear hash rolls over each text's bytes and a chunk ends where its top bits are
zero, so where chunks end depends on the nearby bytes alone and an insertion
moves no later boundary.  Chunks are compared by digest.  The first one, by
doc_id and place, stays; later ones are removed, also inside the same document.
Rows with one doc_id count as one document; a null doc_id comes last.

A passage seldom begins and ends where chunks do.  So each run of removed chunks
grows on both sides, byte by byte, as far as the text around it equals the text
around the first copy of its outermost chunk, and back to the last whole word.  What is
then still shorter than ``PASSAGE`` bytes is a common phrase and stays, so texts that only
share phrases are left alone; so does a short text that repeats whole.

Null and empty texts have no chunks.  A text of any length is cut as a whole.

A digest's first document is found by an aggregation that combines rows before
the shuffle, and only digests seen again are joined back, so a passage that a
third of all documents hold is no hot key that cannot be split.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.llm.spans import KEYS, keyed_texts, without_spans
from premia.llm.texts import utf8_values
from premia.session import new_work_dir
from premia.sources.tables import table_path

#: A chunk has at least MIN_CHUNK bytes, then ends at the first place where
#: MASK_BITS bits are zero (32 bytes later on average), or after MAX_CHUNK bytes.
MIN_CHUNK, MASK_BITS, MAX_CHUNK = 32, 5, 1024
GEAR = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
#: Least length of a removed passage, about 35 words.
PASSAGE = 200
#: Bytes that a run can grow on each side; less than a chunk of a passage is left there.
REACH = MAX_CHUNK
#: A place where a passage may end: after an ASCII character that is in no word, or after
#: one from U+0800 on, where scripts that do not part words lie.
WORD_END = re.compile(rb"[^\w\x80-\xFF]|[\xE0-\xF7][\x80-\xBF]{2,3}")
LAST_WORD_END = re.compile(rb"(?:" + WORD_END.pattern + rb")\Z")
CHUNKS = "doc_id bigint, text_key bigint, start int, stop int, digest binary, repeats_here boolean"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last 32 bytes, each shifted
    left by its distance; built by doubling the span it covers."""
    rolled = GEAR[data]
    for span in (1, 2, 4, 8, 16):
        if span < len(rolled):
            rolled[span:] += rolled[:-span] << np.uint64(span)
    return rolled


def chunk_ends(text: bytes) -> list[int]:
    """Where the text's chunks end; none ends inside a character."""
    data = np.frombuffer(text, np.uint8)
    cut_here = (gear_hashes(data) >> np.uint64(64 - MASK_BITS)) == 0
    starts_character = (np.r_[data[1:], np.uint8(0)] & 0xC0) != 0x80
    ends, start = [], 0
    for place in [*(np.flatnonzero(cut_here & starts_character) + 1).tolist(), len(text)]:
        while place - start > MAX_CHUNK:
            start += MAX_CHUNK
            while start < len(text) and text[start] & 0xC0 == 0x80:
                start += 1
            ends.append(start)
        if place - start >= MIN_CHUNK:
            ends.append(place)
            start = place
    if start < len(text):
        ends.append(len(text))
    return ends


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, starts, stops, digests, again = [], [], [], [], []
        for text in utf8_values(batch.column("text")):
            ends, seen = chunk_ends(text), set()
            begins = [0, *ends[:-1]] if ends else []
            for start, stop in zip(begins, ends):
                digest = hashlib.blake2b(text[start:stop], digest_size=16).digest()
                digests.append(digest)
                again.append(digest in seen)
                seen.add(digest)
            counts.append(len(ends))
            starts += begins
            stops += ends
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(np.repeat(batch.column(key).to_numpy(), np.array(counts, int))) for key in KEYS),
             pa.array(starts, pa.int32()), pa.array(stops, pa.int32()),
             pa.array(digests, pa.binary()), pa.array(again, pa.bool_())],
            [*KEYS, "start", "stop", "digest", "repeats_here"])


def _alike(one: bytes, other: bytes) -> int:
    """How many bytes at the start of both are equal."""
    size = min(len(one), len(other))
    differ = np.flatnonzero(np.frombuffer(one[:size], np.uint8) != np.frombuffer(other[:size], np.uint8))
    return int(differ[0]) if len(differ) else size


def grown_after(text: bytes, first: bytes) -> int:
    """Bytes at the start of ``text`` that ``first`` starts with too, in whole words."""
    size = _alike(text, first)
    if size < REACH and all(len(t) == size or WORD_END.match(t, size) for t in (text, first)):
        return size
    return max((end.end() for end in WORD_END.finditer(text[:size])), default=0)


def grown_before(text: bytes, first: bytes) -> int:
    """Bytes at the end of ``text`` that ``first`` ends with too, in whole words."""
    size = _alike(text[::-1], first[::-1])
    if size < REACH and all(len(t) == size or LAST_WORD_END.search(t[:len(t) - size]) for t in (text, first)):
        return size
    begin = WORD_END.search(text, len(text) - size)
    return len(text) - begin.start() if begin else 0


def _around_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands before and after the asked chunks."""
    for batch in batches:
        rows = [(place["digest"],
                 text[max(place["start"] - REACH, 0):place["start"]] if place["opens"] else b"",
                 text[place["stop"]:place["stop"] + REACH] if place["closes"] else b"")
                for text, asked in zip(utf8_values(batch.column("text")), batch.column("asked"))
                for place in asked.as_py()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, pa.binary()) for values in list(zip(*rows)) or [()] * 3],
            ["digest", "before", "after"])


def _grown_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the outermost chunks with what they grow by."""
    for batch in batches:
        rows = []
        for doc_id, text_key, text, ends in zip(*(batch.column(key) for key in KEYS),
                                                utf8_values(batch.column("text")), batch.column("ends")):
            for end in ends.as_py():
                start, stop = end["start"], end["stop"]
                if end["opens"]:
                    start -= grown_before(text[max(start - REACH, 0):start], end["before"])
                if end["closes"]:
                    stop += grown_after(text[stop:stop + REACH], end["after"])
                rows.append((doc_id.as_py(), text_key.as_py(), start, stop))
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in
             zip(list(zip(*rows)) or [()] * 4, [pa.int64(), pa.int64(), pa.int32(), pa.int32()])],
            [*KEYS, "start", "stop"])


def _grown(documents: DataFrame, repeats: DataFrame, later: DataFrame) -> DataFrame:
    """The outermost chunks of each run of ``later`` ones, grown along the first copy."""
    texts, along = keyed_texts(documents), Window.partitionBy(*KEYS).orderBy("start")
    ends = (later.select(*KEYS, "start", "stop", "digest",
                         (F.coalesce(F.lag("stop").over(along), F.lit(-1)) != F.col("start")).alias("opens"),
                         (F.coalesce(F.lead("start").over(along), F.lit(-1)) != F.col("stop")).alias("closes"))
            .where("opens or closes"))
    wanted = ends.groupBy("digest").agg(F.max("opens").alias("opens"), F.max("closes").alias("closes"))
    # Rows that share the first doc_id may all have the chunk: one of them is asked.
    place = F.min(F.struct(*KEYS, "start", "stop", "opens", "closes")).alias("place")
    asked = (repeats.where("doc_id = first and not repeats_here").join(wanted, "digest")
             .groupBy("digest").agg(place).select("digest", "place.*").groupBy(*KEYS)
             .agg(F.collect_list(F.struct("start", "stop", "digest", "opens", "closes")).alias("asked")))
    around = (texts.join(asked, KEYS).select("text", "asked")
              .mapInArrow(_around_batches, "digest binary, before binary, after binary"))
    met = ends.join(around, "digest").groupBy(*KEYS).agg(F.collect_list(
        F.struct("start", "stop", "opens", "closes", "before", "after")).alias("ends"))
    return (texts.join(met, KEYS).select(*KEYS, "text", "ends")
            .mapInArrow(_grown_batches, "doc_id bigint, text_key bigint, start int, stop int"))


def repeated_chunks(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Spans (doc_id, text_key, start, stop) of chunks that an earlier one equals, and of what
    they grow by; they may overlap.

    A last piece shorter than MIN_CHUNK is too short to count as a passage."""
    work = new_work_dir(spark, "chunks")
    (keyed_texts(documents)
     .mapInArrow(_chunk_batches, CHUNKS).where(F.col("stop") - F.col("start") >= MIN_CHUNK)
     .write.parquet(f"{work}/all"))
    chunks = spark.read.parquet(f"{work}/all")
    firsts = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    chunks.join(firsts, "digest").write.parquet(f"{work}/repeats")
    repeats = spark.read.parquet(f"{work}/repeats")
    later = repeats.where("doc_id > first or repeats_here")
    return later.select(*KEYS, "start", "stop").unionByName(_grown(documents, repeats, later))


def without_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Every document with ``kept``, its bytes without passages that an earlier one has."""
    return without_spans(documents, repeated_chunks(spark, documents), PASSAGE)


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without passages that an earlier one has: sizes and a digest."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return (without_repeats(spark, documents)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
