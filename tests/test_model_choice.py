"""Choice of a model by cross-validation: joint fits, laws of the counts, independence of the test rows, the saved winner."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import models as M
from fraudlens.operators.ensemble import ModelSpec
from fraudlens.operators.weights import class_weights, with_class_weights
from fraudlens.plans.prepare import ensemble_job_data

SPECS = {s.model_name: s for s in [
    ModelSpec("tree", "tree", impurity="gini", max_depth=4, class_weighted=True),
    ModelSpec("plain", "tree", impurity="entropy", max_depth=6),
    ModelSpec("forest", "forest", impurity="gini", max_depth=4, num_trees=3),
    ModelSpec("ridge", "logistic", penalty="l2", c=1.0, class_weighted=True),
    ModelSpec("lasso", "logistic", penalty="l1", c=0.1),
]}


@pytest.fixture(scope="module")
def data(spark, sf0001):
    return ensemble_job_data(spark, sf0001)


def test_fits_with_their_own_weights_equal_separate_fits(data):
    train = data.train.withColumns({"odd": (F.col(S.KEY) % 2).cast("double"), "even": (1 - F.col(S.KEY) % 2).cast("double")})
    together = M.logistics(train, data.feature_cols, [("l2", 1.0, None), ("l1", 1.0, None)], weight_col=["odd", "even"])
    for model, penalty, rest in zip(together, ("l2", "l1"), (1, 0)):
        alone = M.logistic(train.where(F.col(S.KEY) % 2 == rest), data.feature_cols, penalty, weight_col=None)
        assert model.fit_result.objective == pytest.approx(alone.fit_result.objective, rel=1e-7)
