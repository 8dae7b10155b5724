"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte, a
group ends; all tokens of a group are linked with each other.  A pair's count is the
number of documents that link it, and the counts tell the usual partner of a token from
a chance one.

There are about as many pair-document records as tokens, so they are counted where they
arise.  A task takes a block of documents at a time.  Its records go, parted by the
leading digits of the first tokenizer's id, into sorted runs under zstd; at the end of
the block a heap merges the runs and counts each pair.  Only these counts are shuffled:
a pair that every document has makes one row for each block, and no hot key.  Spark adds
them up and finds the highest count of each first id.  The totals stream back to the
blocks that asked for them, and every document adds up those of its own links.

Null and empty texts have no tokens, nor have texts that a tokenizer does not give back
byte for byte.  A text of any length is taken whole.  Repeated rows, also those
without a doc_id, count as documents of their own and each has its row in the result.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.bpe import byte_symbols
from premia.llm.texts import utf8_values
from premia.session import new_work_dir
from premia.sources.tables import table_path

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level vocabularies split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Records of a block, and of one of its runs.
BLOCK_RECORDS, RUN_RECORDS = 4_000_000, 1_000_000
#: Bits of the first id that do not choose a run's part.
PART_BITS = 12
#: Links of a group from which on equal tokens are put together before they are paired.
LARGE_GROUP = 10_000
SUMMARY_ROWS = 100_000
ALIGNED = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups string, pairs array<bigint>, times array<bigint>, summary boolean")
COUNTED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
           "count_sum bigint, groups string")


class TokenizerPair:
    """Encodes texts with both tokenizers and lines up their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        definition = json.loads(byte_level)
        special = {token["content"] for token in definition["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in definition["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        named = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i)
                        else piece.replace("▁", " ").encode() for i, piece in enumerate(named)]
        self.length_a = np.array(list(map(len, self.bytes_a)))
        self.length_b = np.array(list(map(len, self.bytes_b)))
        # Each id in decimal with what can follow it: first side, then second side.
        count_a, count_b = len(self.bytes_a), len(self.bytes_b)
        self.written = [f"{i}{mark}" for count, marks in ((count_a, ",|"), (count_b, ",;"))
                        for mark in marks for i in range(count)]

    def tokens(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides for a space and the text; none where bytes would differ."""
        none = np.array([], np.int64)
        if not text:
            return none, none
        plain, wanted = text.decode("utf-8", "replace"), b" " + text
        a, b = self.a.encode_ordinary(" " + plain), self.b.encode(plain, num_threads=1)
        if (b"".join(map(self.bytes_a.__getitem__, a)) != wanted
                or b"".join(map(self.bytes_b.__getitem__, b)) != wanted):
            return none, none
        return np.array(a, np.int64), np.array(b, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every token of each side the number of its group."""
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        both = ends_a[np.isin(ends_a, ends_b, assume_unique=True)]
        return np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)

    def described(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> str:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        if not len(a):
            return ""
        count_a, count_b = len(self.bytes_a), len(self.bytes_b)
        last_a, last_b = np.r_[group_a[1:] != group_a[:-1], True], np.r_[group_b[1:] != group_b[:-1], True]
        entries = np.empty(len(a) + len(b), np.int64)
        entries[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + count_a * last_a
        entries[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = (
            b + 2 * count_a + count_b * last_b)
        return "".join(map(self.written.__getitem__, entries.tolist()))[:-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, group_a: np.ndarray,
                 group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids, first id in the upper half, in order, and how often each is linked."""
    if not len(a):
        return np.array([], np.int64), np.array([], np.int64)
    of_a, of_b = np.bincount(group_a), np.bincount(group_b)
    first_a, first_b = np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b
    large = np.flatnonzero(of_a * of_b > LARGE_GROUP)
    partners = of_b[group_a]
    partners[np.isin(group_a, large)] = 0
    within = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    pairs, times = np.unique((np.repeat(a, partners) << 32)
                             | b[np.repeat(first_b[group_a], partners) + within], return_counts=True)
    if not len(large):
        return pairs, times
    found, often = [pairs], [times]
    for group in large:
        ids_a, times_a = np.unique(a[first_a[group]:first_a[group] + of_a[group]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[group]:first_b[group] + of_b[group]], return_counts=True)
        found.append(((ids_a << 32)[:, None] | ids_b).ravel())
        often.append(np.outer(times_a, times_b).ravel())
    every, place = np.unique(np.concatenate(found), return_inverse=True)
    total = np.zeros(len(every), np.int64)
    np.add.at(total, place, np.concatenate(often))
    return every, total


class PairRuns:
    """Counts records in bounded memory: sorted runs under zstd, merged on a heap."""

    def __init__(self, run_records: int = RUN_RECORDS):
        self.run_records, self.records = run_records, 0
        self.held: list[np.ndarray] = []
        self.waiting = 0
        self.runs: dict[int, list[bytes]] = {}

    def add(self, pairs: np.ndarray) -> None:
        """One document's distinct pairs."""
        self.held.append(pairs)
        self.waiting += len(pairs)
        self.records += len(pairs)
        if self.waiting >= self.run_records:
            self.end_run()

    def end_run(self) -> None:
        if not self.waiting:
            return
        pairs, documents = np.unique(np.concatenate(self.held), return_counts=True)
        part = pairs >> (32 + PART_BITS)
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, stop in zip(cuts.tolist(), [*cuts[1:].tolist(), len(pairs)]):
            run = np.stack([pairs[start:stop], documents[start:stop]])
            self.runs.setdefault(int(part[start]), []).append(zstandard.compress(run.tobytes(), 1))
        self.held, self.waiting = [], 0

    def counts(self) -> Iterator[tuple[int, int]]:
        """Every pair, in order, with the number of its documents."""
        self.end_run()
        for part in sorted(self.runs):
            runs = [np.frombuffer(zstandard.decompress(run), np.int64).reshape(2, -1).tolist()
                    for run in self.runs.pop(part)]
            merged = heapq.merge(*(zip(*run) for run in runs))
            for pair, same in groupby(merged, itemgetter(0)):
                yield pair, sum(documents for _, documents in same)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                        ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                        ("groups", pa.string()), ("pairs", pa.list_(pa.int64())),
                        ("times", pa.list_(pa.int64())), ("summary", pa.bool_())])
    return pa.RecordBatch.from_arrays([pa.array(column, field.type)
                                       for column, field in zip(zip(*rows), schema)], schema=schema)


def _summary(block: int, runs: PairRuns) -> Iterator[pa.RecordBatch]:
    pairs, documents = [], []
    for pair, count in runs.counts():
        pairs.append(pair)
        documents.append(count)
        if len(pairs) == SUMMARY_ROWS:
            yield _rows([(block, *[None] * 6, pairs, documents, True)])
            pairs, documents = [], []
    if pairs:
        yield _rows([(block, *[None] * 6, pairs, documents, True)])


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def aligned(spark: SparkSession, documents: DataFrame, byte_level_file: str, pieces_file: str,
            digests: bool = False) -> DataFrame:
    """Each document's groups and distinct linked pairs, and for each block of documents
    ``summary`` rows with the pairs of all of them and their numbers of documents.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``; with ``digests`` it is the text's SHA-256."""
    with open(byte_level_file, encoding="utf-8") as first, open(pieces_file, "rb") as second:
        definitions = spark.sparkContext.broadcast((first.read(), second.read()))

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_of = _tokenizers(*definitions.value)
        block, runs = TaskContext.get().partitionId() << 32, PairRuns()
        for batch in batches:
            rows, gathered = [], 0
            for doc_id, text in zip(batch.column("doc_id"), utf8_values(batch.column("text"))):
                a, b = pair_of.tokens(text)
                group_a, group_b = pair_of.groups(a, b)
                pairs, times = linked_pairs(a, b, group_a, group_b)
                groups = pair_of.described(a, b, group_a, group_b)
                if digests and groups:
                    groups = sha256(groups.encode()).hexdigest()
                rows.append((block, doc_id.as_py(), len(a), len(b), int(group_a[-1]) + 1 if len(a) else 0,
                             int(times.sum()), groups, pairs, times, False))
                runs.add(pairs)
                gathered += len(pairs)
                if gathered >= RUN_RECORDS:
                    yield _rows(rows)
                    rows, gathered = [], 0
                if runs.records >= BLOCK_RECORDS:
                    yield from _summary(block, runs)
                    block, runs = block + 1, PairRuns()
            if rows:
                yield _rows(rows)
        yield from _summary(block, runs)

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(align_batches, ALIGNED))


def _with_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """A block's documents with the totals of their own links."""
    totals = totals.sort_by("pair")
    known, total, best = (totals.column(name).to_numpy() for name in ("pair", "total", "best"))
    n_best, count_sum = [], []
    for chunk in rows.to_batches():
        for pairs, times in zip(chunk.column("pairs"), chunk.column("times")):
            place, often = np.searchsorted(known, pairs.values.to_numpy()), times.values.to_numpy()
            n_best.append(int(often[best[place]].sum()))
            count_sum.append(int(often @ total[place]))
    kept = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (kept.append_column("n_best", pa.array(n_best, pa.int64()))
            .append_column("count_sum", pa.array(count_sum, pa.int64()))
            .append_column("groups", rows.column("groups")))


def pair_totals(summaries: DataFrame) -> DataFrame:
    """pair, total (documents that link it) and best (no pair of its first id has more)."""
    totals = summaries.groupBy("pair").agg(F.sum("documents").alias("total"))
    first = F.shiftright("pair", 32)
    highest = totals.groupBy(first.alias("first")).agg(F.max("total").alias("highest"))
    return (totals.withColumn("first", first).join(highest, "first")
            .select("pair", "total", (F.col("total") == F.col("highest")).alias("best")))


def alignment_counts(spark: SparkSession, documents: DataFrame, byte_level_file: str, pieces_file: str,
                     digests: bool = False) -> DataFrame:
    """Every document's tokens, groups and links, how many of its links are their first
    id's most frequent (``n_best``), and the sum of all links' counts."""
    path = new_work_dir(spark, "token-links")
    aligned(spark, documents, byte_level_file, pieces_file, digests).write.option(
        "compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    summaries = (written.where("summary").select("block", F.explode(F.arrays_zip("pairs", "times")).alias("entry"))
                 .select("block", F.col("entry.pairs").alias("pair"), F.col("entry.times").alias("documents")))
    asked = summaries.select(F.col("block").alias("of_block"), "pair").join(pair_totals(summaries), "pair")
    linked = written.where("not summary and n_links > 0").drop("summary")
    counted = (linked.groupBy("block").cogroup(asked.groupBy("of_block"))
               .applyInArrow(_with_totals, COUNTED))
    nothing = F.lit(0).cast("long")
    return counted.unionByName(written.where("not summary and n_links = 0").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", nothing.alias("n_best"),
        nothing.alias("count_sum"), "groups"))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return alignment_counts(spark, documents, os.path.join(folder, BYTE_LEVEL),
                            os.path.join(folder, PIECES), digests=True).withColumnRenamed(
                                "groups", "groups_sha256")
