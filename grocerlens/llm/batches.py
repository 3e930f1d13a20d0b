"""Running a function over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grocerlens.workspace import ship_package

#: Rows handled at once inside a task, so that a worker holds few texts in Python form.
SLICE_ROWS = 256


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str | StructType,
    rows: int = SLICE_ROWS,
) -> DataFrame:
    """``df`` mapped by ``function``, which gets slices of Arrow batches and yields lists of columns.

    A slice has at most ``rows`` rows.
    """
    ship_package(df.sparkSession)
    spark_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(first, rows)
            for batch in batches
            for first in range(0, batch.num_rows, rows)
        )
        for columns in function(slices):
            arrays = [
                column if isinstance(column, pa.Array) else pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def keep_shared(found: DataFrame, other: str | None = None) -> DataFrame:
    """Rows of ``found`` whose ``hash`` is also in another row, or in one with another ``other``.

    Rows are dealt out and sorted by hash, so equal ones are neighbours and a task
    only looks from one row to the next, however many have the same hash.  Of rows
    equal in ``hash`` and ``other``, at least one is kept.
    """
    order = ["hash", other] if other else ["hash"]
    dealt = found.repartition("hash").sortWithinPartitions(*order)

    def run(slices):
        held = None  # the last row so far, unless it has been kept already
        last = None
        for piece in slices:
            first_is_shared = False
            if last is not None:
                first_is_shared = last[0] == piece["hash"][0] and (other is None or last[1] != piece[other][0])
                if first_is_shared and held is not None:
                    yield held.columns
            same = np.diff(piece["hash"].to_numpy()) == 0
            if other:
                same &= np.diff(piece[other].to_numpy()) != 0
            shared = np.concatenate([[first_is_shared], same]) | np.concatenate([same, [False]])
            end = piece.num_rows - 1
            last = (piece["hash"][end], piece[other][end] if other else None)
            held = None if shared[-1] else piece.slice(end)
            yield piece.filter(pa.array(shared)).columns

    return map_batches(dealt, run, dealt.schema, rows=1 << 16)
