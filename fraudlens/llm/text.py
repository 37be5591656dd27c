"""Column expressions for whole texts that the native text jobs share."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: What separates words: ASCII characters other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def whole(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lowered(text: str | Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(whole(text), string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | Column) -> Column:
    """Array of the text's words in lower case; empty for null and empty texts.

    Splitting at the separators is several times faster than extracting the
    words; it leaves an empty piece at an end where the text has a separator.
    """
    return F.filter(F.split(lowered(text), SEPARATORS), lambda word: word != "")


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    The rows are counted first, so a table that grows past the bound is joined
    by a shuffle instead.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


@contextmanager
def batches_of(rows: int, spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside send at most ``rows`` rows at a time to Python, so that long texts need little memory there."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
