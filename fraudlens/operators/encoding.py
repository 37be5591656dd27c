"""Category encoders and the feature assembler.

The dictionary of a category column is computed by one distributed
aggregate (one row per distinct value) and ordered by Spark's binary string
order, i.e. Unicode code point order. It becomes a ``StringIndexerModel``, so
the fitted encoder is a standard ``pyspark.ml`` transformer that can be saved,
loaded and placed in a ``Pipeline``.

* frequency order: most common value first, ties by value; NULL and unseen
  values get the index ``len(labels)``; the output carries nominal metadata,
  so tree learners split on category subsets.
* alphabetical order: position in the sorted list; NULL and unseen values
  get -1; the output is a plain integer with no category metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schema as S

FREQUENCY = "frequency"
ALPHABETICAL = "alphabetical"

# A categorical dictionary larger than this is not a category column.
MAX_LABELS = 100_000


def category_labels(df: DataFrame, col: str = S.TYPE, order: str = FREQUENCY) -> list[str]:
    """Distinct non-null values of ``col`` in encoder order."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    if order == FREQUENCY:
        ordered = counts.orderBy(F.col("n").desc(), F.col(col).asc())
    elif order == ALPHABETICAL:
        ordered = counts.orderBy(F.col(col).asc())
    else:
        raise ValueError(f"unknown order {order!r}")
    labels = [r[0] for r in ordered.select(col).limit(MAX_LABELS + 1).collect()]
    if len(labels) > MAX_LABELS:
        raise ValueError(f"{col!r} has more than {MAX_LABELS} distinct values; not a category column")
    return labels


def fit_category_encoder(df: DataFrame, col: str = S.TYPE, out: str = S.TYPE_INDEX,
                         order: str = FREQUENCY) -> StringIndexerModel:
    """Fit the dictionary of ``col`` on ``df``; returns a ``StringIndexerModel``."""
    labels = category_labels(df, col, order)
    return StringIndexerModel.from_labels(labels, inputCol=col, outputCol=out, handleInvalid="keep")


def encode_by_frequency(df: DataFrame, encoder: StringIndexerModel,
                        out: str = S.TYPE_INDEX) -> DataFrame:
    """Add ``out``: the frequency rank as a double with nominal metadata."""
    return encoder.copy().setOutputCol(out).transform(df)


def encode_alphabetical(df: DataFrame, encoder: StringIndexerModel,
                        out: str = S.TYPE_CODE) -> DataFrame:
    """Add ``out``: 0-based sorted position as an int; NULL or unseen -> -1.

    The encoder's category metadata is dropped so models read a plain number.
    """
    tmp = f"__{out}_index"
    n_labels = len(encoder.labels)
    indexed = encoder.copy().setOutputCol(tmp).transform(df)
    code = F.when(F.col(tmp) < n_labels, F.col(tmp)).otherwise(F.lit(-1)).cast("int")
    return indexed.withColumn(out, code).drop(tmp).withMetadata(out, {})


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns, in order, into one ML vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace an ML vector column by ``array<double>``."""
    return df.withColumn(col, vector_to_array(F.col(col)))
