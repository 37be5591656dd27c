"""Hard majority vote over an array of member predictions.

The class with the most votes wins; on a tie, the tied class that appears
first in the array wins (so with two 0s and two 1s the vote is element 0).
The expression runs inside the row's projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def majority_vote(votes: Column | str) -> Column:
    """Vote of an ``array<int>`` column; NULL for an empty array.

    For each distinct class it builds ``(count, -first_position, class)`` and
    takes the largest struct: more votes first, then the earlier class.
    """
    v = F.col(votes) if isinstance(votes, str) else votes

    def tally(cls: Column) -> Column:
        return F.struct(
            F.size(F.filter(v, lambda x: x == cls)).alias("n"),
            (-F.array_position(v, cls)).alias("pos"),
            cls.alias("cls"),
        )

    return F.array_max(F.transform(F.array_distinct(v), tally)).getField("cls")
