"""Groups of near-duplicate documents by the Jaccard similarity of word shingles.

Two documents are linked when the shingles they share are at least 75 % of those
that either has.  That is a search for T occurrences: a document's partners are in
at least T of the inverted lists of its own shingles.

1. Documents with the same shingles are one set from here on.
2. Every set sends the lowest-hashed part of its shingles.  A set with a partner
   must find a known number of them in other sets; the rest drop out.  Only sets
   that pass send all their shingles.
3. A set left with fewer than T shared shingles drops out too.  The others sort
   their lists by length (DivideSkip): any partner is in one of the shortest
   k - T + 1, so the T - 1 longest are never merged, only probed.  The smaller of
   two partners shares even more of its shingles, 6 in 7, so the pair meets in one
   of its few very shortest lists: those it opens.  A list that no set opens, such
   as one of a template that many otherwise different texts fill in, is left out.
4. The short lists are merged by Spark's sort.  In each, the set that shares most
   of its shingles leads; the others are compared with it, by binary probes into
   its sorted shingles, so a list makes one pair for each member.
5. Pairs that could still join different groups are compared as well, if the smaller
   set opened the list.  What two sets share with their leader bounds what they can
   share with each other; no pair is dropped that these bounds do not exclude.

No list is capped, and every link between different groups is found.  A document
without words is linked with nothing.  Documents with a null doc_id have a null
component; a repeated row counts once, and each of its copies is in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from xxhash import xxh3_64_intdigest

from premia.llm.components import connected_components
from premia.llm.texts import utf8_values
from premia.session import new_work_dir
from premia.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Part of its shingles, in percent, that a set wants to see again among the first sent.
SEEN_AGAIN_PERCENT = 10
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_SETS = 1_000_000


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles, A-Z in lower case."""
    words = text.lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - SHINGLE_WORDS + 1
    rolled = hashes[:count].copy()
    for place in range(1, SHINGLE_WORDS):
        rolled = rolled * MULTIPLIER + hashes[place:place + count]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * MULTIPLIER
    return np.unique(rolled ^ (rolled >> np.uint64(29)))


def set_id(hashes: np.ndarray) -> int:
    """One number for the whole set, as a signed 64-bit integer."""
    return int(np.uint64(xxh3_64_intdigest(hashes.tobytes())).astype(np.int64))


def _ceil_percent(value, percent: int):
    return -(-value * percent // 100)


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text) for text in utf8_values(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_id(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])


def _first_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest hashes of each set, once for equal sets in a task."""
    sent: set[int] = set()
    for batch in batches:
        ids, sizes, firsts = [], [], []
        for text in utf8_values(batch.column("text")):
            own = shingles(text)
            name, size = set_id(own), len(own)
            if not size or name in sent:
                continue
            if len(sent) > REMEMBERED_SETS:
                sent.clear()
            sent.add(name)
            first = (size - _ceil_percent(size, SIMILARITY_PERCENT)
                     + _ceil_percent(size, SEEN_AGAIN_PERCENT))
            firsts.append(own[:first].view(np.int64))
            ids.append(name)
            sizes.append(size)
        if ids:
            times = [len(first) for first in firsts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(firsts)), pa.array(np.repeat(np.array(ids, np.int64), times)),
                 pa.array(np.repeat(np.array(sizes, np.int32), times))], ["shingle", "set_id", "size"])


def _whole_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text) for text in utf8_values(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_id(s) for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "shingles"])


def _probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of one set's shingles a binary search finds in the other's."""
    for batch in batches:
        shared = []
        for one, other in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            few, many = sorted((one.values.to_numpy(), other.values.to_numpy()), key=len)
            place = np.minimum(np.searchsorted(many, few), len(many) - 1)
            shared.append(int((many[place] == few).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64())], ["a", "b", "shared"])


def _needed(size_a: Column, size_b: Column) -> Column:
    """The least number of shared shingles that links two sets of these sizes."""
    both = 100 + SIMILARITY_PERCENT
    return F.floor(((size_a + size_b) * SIMILARITY_PERCENT + (both - 1)) / both)


def _passing_sets(documents: DataFrame) -> DataFrame:
    """Ids of sets of which enough of the first shingles are in other sets too."""
    first = documents.select("text").mapInArrow(_first_batches, "shingle bigint, set_id bigint, size int")
    of_shingle = Window.partitionBy("shingle")
    shared = (first.withColumn("least", F.min("set_id").over(of_shingle))
              .withColumn("most", F.max("set_id").over(of_shingle)).where("least < most"))
    # The smallest partner wants to see the fewest again.
    partner = F.ceil(F.col("size") * SIMILARITY_PERCENT / 100)
    wanted = F.ceil(partner * SEEN_AGAIN_PERCENT / 100)
    return (shared.groupBy("set_id", "size").agg(F.count(F.lit(1)).alias("seen"))
            .where(F.col("seen") >= wanted).select("set_id"))


def _inverted_lists(documents: DataFrame, sets: DataFrame, passing: DataFrame) -> DataFrame:
    """set_id, size, k (shingles that other sets have too), those shingles sorted,
    ``short``: the ones whose lists are merged, and ``opened``: how many of these, from
    the first, have lists in which the set meets every larger partner."""
    chosen = (sets.join(passing, "set_id", "left_semi").groupBy("set_id")
              .agg(F.min("doc_id").alias("chosen_id")))
    schema = "set_id bigint, shingles array<bigint>"
    named = (documents.join(chosen, F.col("doc_id") == F.col("chosen_id"), "left_semi").select("text")
             .mapInArrow(_whole_batches, schema))
    # Sets that only documents without an id have.
    nameless = (documents.where("doc_id is null").select("text").mapInArrow(_whole_batches, schema)
                .join(chosen.where("chosen_id is null"), "set_id", "left_semi"))
    whole = named.unionByName(nameless)
    # A set comes more than once where rows share a doc_id or have none.
    rows = (whole.select("set_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
            .repartition("shingle").distinct())
    length = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    shared = (rows.withColumn("length", length).where("length > 1").groupBy("set_id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("length", "shingle"))).alias("lists"),
                   F.count(F.lit(1)).alias("k")))
    least = F.ceil(F.col("size") * SIMILARITY_PERCENT / 100)
    return (shared.where(F.col("k") >= least)
            .select("set_id", "size", "k", F.sort_array("lists.shingle").alias("shingles"),
                    F.slice("lists.shingle", F.lit(1), (F.col("k") - least + 1).cast("int"))
                    .alias("short"),
                    (F.col("k") - _needed(F.col("size"), F.col("size")) + 1).alias("opened")))


def _compared(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """``shared`` for pairs of set ids (a, b)."""
    def side(name: str) -> DataFrame:
        return lists.select(F.col("set_id").alias(name), F.col("shingles").alias(f"shingles_{name}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "shingles_a", "shingles_b")
            .mapInArrow(_probe_batches, "a bigint, b bigint, shared bigint"))


def linked_sets(spark: SparkSession, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """node (a set id) and component for every set that is linked with another."""
    work = new_work_dir(spark, "jaccard-join")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    passing = written("passing", _passing_sets(documents))
    lists = written("lists", _inverted_lists(documents, sets, passing))
    members = (lists.select("set_id", "size", "k", "opened", F.posexplode("short").alias("place", "shingle"))
               .withColumn("opens", F.col("place") < F.col("opened")).drop("place", "opened"))
    leaders = (members.groupBy("shingle")
               .agg(F.max(F.struct((F.col("k") / F.col("size")).alias("part"), "set_id", "size"))
                    .alias("leader"), F.count(F.lit(1)).alias("length"), F.max("opens").alias("open"))
               .where("length > 1 and open")
               .select("shingle", F.col("leader.set_id").alias("leader"),
                       F.col("leader.size").alias("leader_size")))
    led = written("led", members.join(leaders, "shingle"))
    stars = (led.where("set_id != leader")
             .select(F.col("set_id").alias("a"), F.col("leader").alias("b"),
                     F.col("size").alias("size_a"), F.col("leader_size").alias("size_b")).distinct())
    sizes = stars.select("a", "b", "size_a", "size_b")
    star = written("star", _compared(stars.select("a", "b"), lists).join(sizes, ["a", "b"]))
    links = star.where(F.col("shared") >= _needed(F.col("size_a"), F.col("size_b")))
    groups = connected_components(spark, links)
    across = written("across", _across(led, star, groups, lists))
    if across.isEmpty():
        return groups
    more = across.select("group_a", "group_b").distinct()
    joined = connected_components(spark, more.toDF("a", "b"))
    merged = groups.join(joined.toDF("component", "larger"), "component", "left").select(
        "node", F.coalesce("larger", "component").alias("component"))
    # A set that no leader is linked with is a group of its own until now.
    alone = joined.join(groups, "node", "left_anti")
    return merged.unionByName(alone)


def _pairs_across(led: DataFrame, star: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets of different groups under one leader that could be linked."""
    # Copies meet in many lists with one leader: they are paired once under it.
    known = led.groupBy("leader", "set_id", "size", "k").agg(F.max("opens").alias("opens")).join(
        star.select(F.col("a").alias("set_id"), F.col("b").alias("leader"), "shared"),
        ["set_id", "leader"])
    lead = groups.toDF("leader", "leader_group")
    placed = (known.join(groups.toDF("set_id", "group"), "set_id", "left").join(lead, "leader", "left")
              .select("leader", "set_id", "size", "k", "shared", "opens",
                      F.coalesce("group", "set_id").alias("group"),
                      (F.coalesce("group", "set_id") != F.coalesce("leader_group", "leader")).alias("outside")))

    def side(name: str) -> DataFrame:
        return placed.select("leader", *[F.col(c).alias(f"{c}_{name}") for c in placed.columns[1:]])

    needed = _needed(F.col("size_a"), F.col("size_b"))
    # Shared with each other: at most what one shares with the leader, and all of
    # the other's shared shingles that the leader does not have.
    possible = ((F.col("group_a") != F.col("group_b")) & (F.col("size_a") <= F.col("size_b"))
                & (F.least("k_a", "k_b") >= needed)
                & (F.col("shared_a") + F.col("k_b") - F.col("shared_b") >= needed)
                & (F.col("shared_b") + F.col("k_a") - F.col("shared_a") >= needed))
    # Sets of the leader's own group, which may be very many, are never paired with each other.
    smaller, larger = side("a").where("opens_a"), side("b")
    pairs = (smaller.where("outside_a").join(larger, "leader").where(possible)
             .unionByName(smaller.where("not outside_a").join(larger.where("outside_b"), "leader").where(possible)))
    return pairs.select(F.least("set_id_a", "set_id_b").alias("a"),
                        F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def _across(led: DataFrame, star: DataFrame, groups: DataFrame, lists: DataFrame) -> DataFrame:
    """Links between sets of different groups that have a leader in common."""
    of_set = lists.select("set_id", "size").join(groups.toDF("set_id", "group"), "set_id", "left").select(
        "set_id", "size", F.coalesce("group", "set_id").alias("group"))
    return (_compared(_pairs_across(led, star, groups), lists).join(of_set.toDF("a", "size_a", "group_a"), "a")
            .join(of_set.toDF("b", "size_b", "group_b"), "b")
            .where(F.col("shared") >= _needed(F.col("size_a"), F.col("size_b"))))


def similar_groups(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = new_work_dir(spark, "shingle-sets")
    rows.mapInArrow(_set_batches, "doc_id bigint, n_shingles bigint, set_id bigint").write.parquet(path)
    sets = spark.read.parquet(path)
    groups = linked_sets(spark, rows, sets.where("n_shingles > 0"))
    of_document = (sets.where("n_shingles > 0").join(groups.toDF("set_id", "component"), "set_id", "left")
                   .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")))
    smallest = of_document.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    linked = (of_document.join(smallest, "component")
              .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("smallest"))
                      .alias("component_id")))
    empty = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(empty)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(spark, spark.read.parquet(table_path(source_dir, "documents")))
