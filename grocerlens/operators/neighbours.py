"""Each point's nearest others, exactly, without comparing all pairs.

Points are dealt to cells by a tree of cuts, learned from a bounded sample, and each cell
knows the box around its points.  A point first looks at its own cell.  The distance of the
k-th nearest there bounds the search: only cells whose box comes as near can hold a nearer
one.  The point visits those, takes from them only what is within its bound, and the best of
all visits remain.

Points of equal features are one vector with the keys of its first points.  So a large group
of equal points, such as owners who bought nothing, costs as much as one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.operators.cells import cells_of, cuts, matrix
from grocerlens.operators.kmedoids import feature_vector
from grocerlens.workspace import materialize, ship_package

#: Vectors that a cell should hold, the most cells, and the sample that places their cuts.
CELL_VECTORS = 512
MOST_CELLS = 4096
SAMPLE_VECTORS = 32 * MOST_CELLS
#: Visits to a cell that one task handles, and distances that it holds at once.
TASK_VISITS = 50_000
MATRIX_CELLS = 1 << 21

_NO_KEY = np.iinfo(np.int64).max  # a missing key, which comes last


def _nearest(points: np.ndarray, others: np.ndarray, k: int):
    """For each point, the places of and squared distances to its k nearest others, in blocks.

    Of equally near ones those that stand first come first.
    """
    step = max(1, MATRIX_CELLS // max(len(others), 1))
    for first in range(0, len(points), step):
        own = points[first : first + step]
        squares = np.zeros((len(own), len(others)))
        for feature in range(points.shape[1]):
            squares += (own[:, feature, None] - others[None, :, feature]) ** 2
        places = np.argsort(squares, axis=1, kind="stable")[:, :k]
        yield first, places, np.take_along_axis(squares, places, axis=1)


def _within(points: np.ndarray, radius: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The places of each point and of its k nearest others that are no farther than its radius, and their squared distances."""
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for first, at, squares in _nearest(points, others, k):
        row, nth = np.nonzero(squares <= radius[first : first + len(at), None])
        found.append((row + first, at[row, nth], squares[row, nth]))
    return tuple(np.concatenate(one) for one in zip(*found, strict=True))


def nearest_others(points: DataFrame, key: str, feature_cols: Sequence[str], k: int) -> DataFrame:
    """The ``k`` nearest other points of each: ``key``, ``position``, ``other`` and ``similarity``.

    The similarity is minus the squared Euclidean distance.  Positions count from 1, the most
    similar; of equally similar points, those of lower key come first, a missing key last.
    Keys are whole numbers, each used once.  A point has fewer rows if there are fewer others.
    """
    ship_package(points.sparkSession)
    width = len(feature_cols)
    own = materialize(points.select(F.col(key).cast("bigint").alias("key"), feature_vector(feature_cols).alias("features")), name="points")
    order = F.coalesce("key", F.lit(int(_NO_KEY)))
    first_keys = Window.partitionBy("features").orderBy(order)
    vectors = materialize(
        own.withColumn("nth", F.row_number().over(first_keys))
        .where(F.col("nth") <= k + 1)
        .groupBy("features")
        .agg(F.sort_array(F.collect_list(order)).alias("keys"))
        .withColumn("vector", F.monotonically_increasing_id()),
        name="vectors",
    )
    count = vectors.count()
    cells = min(max(count // CELL_VECTORS, 1), MOST_CELLS)
    sample = vectors.select("features").orderBy(F.xxhash64("features")).limit(SAMPLE_VECTORS).toArrow()
    tree = cuts(matrix(sample["features"], width), cells) if count else []

    def deal(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.append_column("cell", pa.array(cells_of(matrix(table["features"], width), tree), "int32")).to_batches()

    dealt = materialize(
        vectors.mapInArrow(deal, "features array<double>, keys array<bigint>, vector bigint, cell int"), name="cells"
    )
    bounds = [bound(F.col("features")[i]) for bound in (F.min, F.max) for i in range(width)]
    boxes = dealt.groupBy("cell").agg(F.array(*bounds).alias("box")).toArrow()  # at most MOST_CELLS rows
    box_cells, box = boxes["cell"].to_numpy(), matrix(boxes["box"], 2 * width)

    def visit(table: pa.Table) -> pa.Table:
        """The cells that each vector of one cell has to visit."""
        features = matrix(table["features"], width)
        places, cells, radii = [], [], []
        for first, _, squares in _nearest(features, features, k + 1):
            # the vector itself is among them
            radius = squares[:, k] if squares.shape[1] > k else np.full(len(squares), np.inf)
            block = features[first : first + len(radius)]
            for start in range(0, len(box), 256):
                low, high = box[start : start + 256, :width], box[start : start + 256, width:]
                away = np.zeros((len(block), len(low)))
                for i in range(width):
                    value = block[:, i, None]
                    away += np.maximum(np.maximum(low[None, :, i] - value, value - high[None, :, i]), 0) ** 2
                row, cell = np.nonzero(away <= radius[:, None])
                places.append(row + first)
                cells.append(box_cells[cell + start])
                radii.append(radius[row])
        place = np.concatenate(places)
        return pa.table({
            "vector": table["vector"].combine_chunks().take(pa.array(place)),
            "features": table["features"].combine_chunks().take(pa.array(place)),
            "cell": pa.array(np.concatenate(cells), "int32"),
            "radius": pa.array(np.concatenate(radii), "double"),
        })

    visits = materialize(
        dealt.groupBy("cell").applyInArrow(visit, "vector bigint, features array<double>, cell int, radius double"), name="visits"
    )
    parts = visits.groupBy("cell").agg((1 + F.floor(F.count("*") / TASK_VISITS)).cast("int").alias("parts"))
    visitors = visits.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.hash("vector"), "parts")).drop("parts")
    hosts = dealt.join(F.broadcast(parts), "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def compare(guests: pa.Table, hosts: pa.Table) -> pa.Table:
        """The k + 1 nearest vectors in one cell for each visitor, itself among them at home, within its radius."""
        lists = hosts["keys"].combine_chunks()
        hosts = hosts.take(pa.array(np.argsort([own[0].as_py() for own in lists], kind="stable")))
        points, others = (matrix(table["features"], width) for table in (guests, hosts))
        guest, host, squares = _within(points, guests["radius"].to_numpy(), others, k + 1)
        return pa.table({
            "vector": guests["vector"].combine_chunks().take(pa.array(guest)),
            "keys": hosts["keys"].combine_chunks().take(pa.array(host)),
            "distance": pa.array(squares, "double"),
        })

    nearest = (
        visitors.groupBy("cell", "part")
        .cogroup(hosts.groupBy("cell", "part"))
        .applyInArrow(compare, "vector bigint, keys array<bigint>, distance double")
        .withColumn("nth", F.row_number().over(Window.partitionBy("vector").orderBy("distance", F.col("keys")[0])))
        .where(F.col("nth") <= k + 1)
        .select("vector", "distance", F.explode("keys").alias("other"))
        .withColumn("nth", F.row_number().over(Window.partitionBy("vector").orderBy("distance", "other")))
        .where(F.col("nth") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list(F.struct("distance", "other"))).alias("others"))
    )
    listed = own.join(vectors.join(nearest, "vector").select("features", "others"), "features")
    others = F.slice(F.filter("others", lambda other: other["other"] != order), 1, k)
    return listed.select("key", F.posexplode(others).alias("place", "found")).select(
        F.col("key").alias(key),
        (F.col("place") + 1).cast("int").alias("position"),
        F.when(F.col("found.other") != F.lit(int(_NO_KEY)), F.col("found.other")).alias("other"),
        (0 - F.col("found.distance")).alias("similarity"),
    )
