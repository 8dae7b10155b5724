"""Exact nearest neighbours within groups, without comparing every pair of rows.

Rows are sorted along a curve through their coordinates and cut into small blocks, so a block's
rows are alike.  The k-th nearest row in its own block limits how far a row's neighbours can be.
Only blocks whose bounding box begins within that limit are searched, first judged for a whole
block, then for each of its rows.  Boxes, of which there is one for every ``BLOCK_ROWS`` rows,
are all a group compares with each other.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.operators.ranking import number_rows
from premia.session import new_work_dir

BLOCK_ROWS = 64
#: Bits of a position on the curve, shared among the coordinates.
CURVE_BITS = 60


def curve_position(coordinates: list[str], extent: Column) -> Column:
    """The leading bits of all coordinates (1 to ``extent``), highest bits first."""
    bits = CURVE_BITS // len(coordinates)
    cells = [F.floor((F.col(c) - 1) * 2**bits / extent).cast("long") for c in coordinates]
    taken = [F.shiftright(cell, bit).bitwiseAND(F.lit(1)) for bit in reversed(range(bits)) for cell in cells]
    return reduce(add, [F.shiftleft(bit, place) for place, bit in enumerate(reversed(taken))])


def _squares(differences: list[Column]) -> Column:
    return reduce(add, [d * d for d in differences])


def searched_blocks(blocks: DataFrame, group: list[str], coordinates: list[str]) -> DataFrame:
    """For each block the blocks, itself included, that can hold neighbours of its rows.

    ``other`` is such a block, with its bounding box."""
    boxes = blocks.groupBy(*group, "block").agg(
        *[F.min(c).alias(f"low_{c}") for c in coordinates], *[F.max(c).alias(f"high_{c}") for c in coordinates],
        F.when(F.count("reach") == F.count(F.lit(1)), F.max("reach")).alias("reach"))
    own = boxes.select(*group, "block", "reach", *[F.col(f"{end}_{c}").alias(f"own_{end}_{c}")
                                                   for c in coordinates for end in ("low", "high")])
    between = _squares([F.greatest(F.lit(0), F.col(f"low_{c}") - F.col(f"own_high_{c}"),
                                   F.col(f"own_low_{c}") - F.col(f"high_{c}")) for c in coordinates])
    return (own.join(boxes.drop("reach").withColumnRenamed("block", "other"), group)
            .where(F.col("reach").isNull() | (between <= F.col("reach")))
            .select(*group, "block", "other", *[f"{end}_{c}" for c in coordinates for end in ("low", "high")]))


def blocks_with_reach(spark: SparkSession, points: DataFrame, group: list[str], row_id: str,
                      coordinates: list[str], extent: str, k: int) -> DataFrame:
    """``points`` with their block and ``reach``, the squared distance of the k-th nearest
    row there (NULL in a block of k rows or fewer)."""
    on_curve = points.withColumn("curve", curve_position(coordinates, F.col(extent)))
    placed = number_rows(spark, on_curve, group, ["curve", row_id], out="place").select(
        *group, row_id, *coordinates, F.floor((F.col("place") - 1) / BLOCK_ROWS).alias("block"))
    near = placed.select(*group, "block", *[F.col(c).alias(f"near_{c}") for c in coordinates])
    distance = _squares([F.col(c) - F.col(f"near_{c}") for c in coordinates])
    # The row itself comes first, at distance 0.
    return (placed.join(near, [*group, "block"]).groupBy(*placed.columns)
            .agg(F.get(F.sort_array(F.collect_list(distance)), F.lit(k)).alias("reach")))


def nearest_rows(spark: SparkSession, points: DataFrame, group: list[str], row_id: str,
                 coordinates: list[str], extent: str, k: int) -> DataFrame:
    """The k nearest other rows of each row's group: rank from 1, peer_id and distance.

    ``coordinates`` are whole numbers from 1 to the column ``extent``; the distance is the sum
    of their squared differences, and of equally distant rows the smaller id comes first.
    ``row_id`` must be unique in its group.  Rows with equal coordinates are at distance 0 from
    one another and are all compared."""
    path = new_work_dir(spark, "nearest-rows")
    blocks_with_reach(spark, points, group, row_id, coordinates, extent, k).write.parquet(path)
    blocks = spark.read.parquet(path)
    reach = F.col("reach")
    to_box = _squares([F.greatest(F.lit(0), F.col(f"low_{c}") - F.col(c), F.col(c) - F.col(f"high_{c}"))
                       for c in coordinates])
    asking = (blocks.join(searched_blocks(blocks, group, coordinates), [*group, "block"])
              .where(reach.isNull() | (to_box <= reach)).select(*group, row_id, *coordinates, "reach", "other"))
    peers = blocks.select(*group, F.col("block").alias("other"), F.col(row_id).alias("peer_id"),
                          *[F.col(c).alias(f"peer_{c}") for c in coordinates])
    distance = _squares([F.col(c) - F.col(f"peer_{c}") for c in coordinates])
    found = (asking.join(peers, [*group, "other"]).where(F.col(row_id) != F.col("peer_id"))
             .withColumn("distance", distance).where(reach.isNull() | (F.col("distance") <= reach)))
    nearest = Window.partitionBy(*group, row_id).orderBy("distance", "peer_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select(*group, row_id, "rank", "peer_id", "distance"))
