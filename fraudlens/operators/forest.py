"""A fitted random forest: the mean of its trees' class shares as probability of class 1."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.bagged_trees import TREE_PARTS, BaggedTrees, packed, unpacked


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        trees = self.model.trees
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={
            "cuts": [[float(c) for c in row[np.isfinite(row)]] for row in trees.cuts], "bins": trees.cuts.shape[1]})
        rows = [(i, *map(bytearray, packed(tree))) for i, tree in enumerate(trees.trees)]
        self.sparkSession.createDataFrame(rows, "tree int" + "".join(f", {n} binary" for n in TREE_PARTS)).write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        saved = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        cuts = np.full((len(saved["cuts"]), saved["bins"]), np.inf)
        for row, points in zip(cuts, saved["cuts"]):
            row[:len(points)] = points
        rows = self.sparkSession.read.parquet(f"{path}/trees").orderBy("tree").collect()
        return ForestModel(BaggedTrees([unpacked([r[n] for n in TREE_PARTS]) for r in rows], cuts, []))


class ForestModel(Model, MLWritable, MLReadable):
    """Adds ``probability`` (a vector of both classes') and the prediction: 1 when class 1 is the likelier one."""

    def __init__(self, trees: BaggedTrees, features_col: str = "features", prediction_col: str = "prediction"):
        super().__init__()
        self.trees = trees
        self.features_col, self.prediction_col, self.probability_col = features_col, prediction_col, "probability"

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()

    def setPredictionCol(self, value: str) -> ForestModel:
        self.prediction_col = value
        return self

    def setFeaturesCol(self, value: str) -> ForestModel:
        self.features_col = value
        return self

    def setProbabilityCol(self, value: str) -> ForestModel:
        """No probability is added if ``value`` is empty."""
        self.probability_col = value
        return self

    def predicted_counts(self, dataset: DataFrame, by: Sequence[str]) -> DataFrame:
        """Number of rows (``n``) per value of the columns ``by`` and set of bins, with the prediction they share.

        Each such set goes through the trees once, and the more rows a table has, the more of them share one.
        """
        values = dataset.select(*by, vector_to_array(self.features_col).alias("_values"))
        binned = values.select(*by, self.trees.binned(self._entries("_values")).alias("_bins"))
        counted = binned.groupBy(*by, "_bins").agg(F.count(F.lit(1)).alias("n"))
        share = self.trees.mean_share_of_bins("_bins")
        return counted.select(*by, "n", F.when(share > 0.5, 1).otherwise(0).alias(self.prediction_col))

    def _entries(self, values: str) -> list[Column]:
        return [F.col(values)[i] for i in range(len(self.trees.cuts))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values, share = f"__{self.uid}_values", f"__{self.uid}_share"
        out = dataset.withColumn(values, vector_to_array(self.features_col))
        out = out.withColumn(share, self.trees.mean_share(self._entries(values)))
        if self.probability_col:
            out = out.withColumn(self.probability_col, array_to_vector(F.array(1 - F.col(share), F.col(share))))
        return out.withColumn(self.prediction_col, F.when(F.col(share) > 0.5, 1.0).otherwise(0.0)).drop(values, share)
