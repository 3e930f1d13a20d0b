"""Exact-size, repeatable random samples.

``DataFrame.sample`` returns a random *fraction*, not an exact count, and
``rand(seed)`` depends on how the input happens to be split.  Here each row
gets a pseudo-random key from a seeded hash of its own content, and the ``n``
smallest keys win.  Spark runs that as a distributed top-n
(``TakeOrderedAndProject``): each task keeps its best ``n`` rows and only those
reach the final merge, so the sample costs one scan and no full shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(
    df: DataFrame, n: int, seed: int, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """``n`` rows drawn uniformly without replacement (all rows when fewer).

    The draw depends only on ``seed`` and the row contents (``key_columns``,
    all columns by default), so the same seed over the same data gives the
    same rows however the data is partitioned.
    Equal rows get equal keys and are drawn together; where rows can repeat, give
    ``source_row`` of ``with_source_row`` as the key.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    cols = list(key_columns or df.columns)
    draw = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return df.orderBy(draw).limit(n)


#: Names the stored row that a row comes from, so that equal rows are told apart.
SOURCE_ROW = "source_row"


def with_source_row(table: DataFrame) -> DataFrame:
    """A table read from files, with ``source_row``: the name of its file and the position in it.

    The folder doesn't count, so a copy of the table elsewhere gives the same sample.
    """
    return table.withColumn(SOURCE_ROW, F.struct("_metadata.file_name", "_metadata.row_index"))
