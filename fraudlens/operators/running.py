"""Running totals in a sorted order over any number of rows, spread over all tasks.

A window over a whole table, or over one large group, runs in a single task.
Here the rows are dealt by ranges of the order; each range adds up its own rows
and starts from the totals of the ranges before it. Only those totals, one row
per range and group, pass through one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.storage import stage


def running_totals(df: DataFrame, sums: Sequence[str], order: Sequence[str], by: Sequence[str] = (),
                   descending: bool = False) -> DataFrame:
    """Add ``<name>_so_far`` for each of ``sums``: its total over the row and all earlier ones of the same group.

    Rows that are equal in ``by`` and ``order`` get different totals, so
    aggregate them first where that matters.
    """
    direction = [F.desc(c) if descending else F.asc(c) for c in order]
    rows = (df.repartitionByRange(*by, *direction).sortWithinPartitions(*by, *direction)
            .withColumn("_row", F.monotonically_increasing_id()))
    rows = stage(rows, "sorted").withColumn("_range", F.shiftright("_row", 33))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*by, "_range").agg(*[F.sum(s).alias(f"_{s}") for s in sums])
    ranges = ranges.select(*by, "_range", *[F.coalesce(F.sum(f"_{s}").over(earlier), F.lit(0)).alias(f"_{s}") for s in sums])
    within = Window.partitionBy(*by, "_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(ranges, [*by, "_range"]).select(
        *df.columns, *[(F.sum(s).over(within) + F.col(f"_{s}")).alias(f"{s}_so_far") for s in sums])


def numbered(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), out: str = "number") -> DataFrame:
    """Add ``out``: 1, 2, 3, ... in the order of ``order`` within each group."""
    return running_totals(df.withColumn("_one", F.lit(1)), ["_one"], order, by).drop("_one").withColumnRenamed("_one_so_far", out)
