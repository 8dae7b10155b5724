"""Drawing the documents most like a target collection, by importance resampling.

Every word run falls into one of a fixed number of buckets.  How much more common a
bucket is in the target than in the corpus is its gain, and a document's weight is the
sum of its gains.  Adding Gumbel noise to the weights and taking the highest scores draws
without replacement in proportion to the weights' exponentials.

1. An untrained Split pre-tokenizer over the text, A-Z in lower case, gives the words with
   their offsets.  A pair of offsets, the start of one word and the end of another, cuts
   out each run; its CRC-32 names the bucket.  Buckets are kept, so texts are read once.
2. Each task counts its buckets before anything is shuffled.
3. The noise comes from a digest of the doc_id, so that reruns draw the same documents.

Null and empty texts have no features and weight 0.  A null doc_id counts as empty text in
the digest and comes first among ties.  Repeated rows are documents of their own.  In an
empty table nothing is drawn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from premia.llm.texts import utf8_values
from premia.operators.ranking import number_rows
from premia.session import new_work_dir
from premia.sources.tables import table_path

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Words in the longest run that is a feature.
RUN_WORDS = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
BATCH_FEATURES = 1_000_000


def word_splitter() -> Split:
    return Split(Regex(WORD), "removed", invert=True)


def run_buckets(splitter: Split, text: bytes, run_words: int, buckets: int) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every run of 1 to ``run_words`` words."""
    words = [word.encode() for word, _ in splitter.pre_tokenize_str(text.lower().decode("utf-8", "replace"))]
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    return len(words), [crc32(joined[start:stop - 1]) % buckets for length in range(1, run_words + 1)
                        for start, stop in zip(ends, ends[length:])]


def bucketed(documents: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words and the buckets of every document's features."""
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        ids, words, features = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(words, pa.int64()), pa.array(features, pa.list_(pa.int32()))],
            ["doc_id", "n_words", "features"])

    def bucket_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = word_splitter()
        for batch in batches:
            rows, gathered = [], 0
            for doc_id, text in zip(batch.column("doc_id"), utf8_values(batch.column("text"))):
                n_words, features = run_buckets(splitter, text, run_words, buckets)
                rows.append((doc_id.as_py(), n_words, np.array(features, np.int32)))
                gathered += len(features)
                if gathered >= BATCH_FEATURES:
                    yield batch_of(rows)
                    rows, gathered = [], 0
            if rows:
                yield batch_of(rows)

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(bucket_batches, "doc_id bigint, n_words bigint, features array<int>"))


def histogram(features: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """bucket and n, the features in it; each task counts its own first."""
    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    counted = features.select("features").mapInArrow(count_batches, "bucket int, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(spark: SparkSession, corpus: DataFrame, target: DataFrame,
                 buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in ``target``, floored.

    Both arguments are histograms; one number for each bucket comes to the driver."""
    counts = (spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
              .join(corpus.withColumnRenamed("n", "s"), "bucket", "left")
              .join(target.withColumnRenamed("n", "t"), "bucket", "left").fillna(0, ["s", "t"])).toArrow()
    s, t = (np.zeros(buckets) for _ in range(2))
    place = counts.column("bucket").to_numpy()
    s[place], t[place] = counts.column("s").to_numpy(), counts.column("t").to_numpy()
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weighed(spark: SparkSession, features: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the features' gains."""
    sent = spark.sparkContext.broadcast(gains)

    def weigh_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            sizes = lists.value_lengths().to_numpy()
            before = np.r_[0, np.cumsum(sent.value[lists.flatten().to_numpy()])]
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(sizes, pa.int64()),
                 pa.array(before[ends] - before[ends - sizes])], ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh_batches, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resampled(spark: SparkSession, documents: DataFrame, target: DataFrame, drawn_percent: int = DRAWN_PERCENT,
              min_words: int = MIN_WORDS, seed: int = SEED, run_words: int = RUN_WORDS,
              buckets: int = BUCKETS) -> DataFrame:
    """Every document's n_features, weight and score, and its rank among those drawn.

    ``drawn_percent`` of the documents with at least ``min_words`` words are drawn; the
    others have no rank.  ``target`` needs a column ``text`` only."""
    work = new_work_dir(spark, "importance")
    bucketed(documents, run_words, buckets).write.parquet(f"{work}/features")
    features = spark.read.parquet(f"{work}/features")
    wanted = bucketed(target.select(F.lit(None).alias("doc_id"), "text"), run_words, buckets)
    gains = bucket_gains(spark, histogram(features, buckets), histogram(wanted, buckets), buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed(spark, features, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even))))
    scored.write.parquet(f"{work}/scores")
    scored = spark.read.parquet(f"{work}/scores")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * drawn_percent // 100
    ranked = number_rows(spark, scored.where(long_enough).withColumn("descending", -F.col("score")),
                         [], ["descending", "doc_id"], "place")
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
            .unionByName(scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))))


def drawn_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tenth of the corpus that is most like the benchmark texts, with all weights."""
    documents, target = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "benchmark"))
    return resampled(spark, documents, target)
