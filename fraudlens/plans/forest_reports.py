"""What the 100-tree forest of the tree job does with the test rows: its alert thresholds and the features it relies on."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.functions import rates
from fraudlens.functions.hashing import seeded_hash
from fraudlens.operators import evaluation as V
from fraudlens.operators.ensemble import fit_spec, load_model_specs
from fraudlens.operators.forest import ForestModel
from fraudlens.operators.running import numbered, running_totals
from fraudlens.plans.prepare import PreparedData, tree_job_data
from fraudlens.sources import tables
from fraudlens.storage import stage

FOREST = "forest_100"
UNTOUCHED = "none"


def fitted_forest(spark: SparkSession, data_dir: str):
    """The forest as the tree job fits it, and that job's data."""
    spec = load_model_specs(tables.model_specs(spark, data_dir))[FOREST]
    data = tree_job_data(spark, data_dir)
    return fit_spec(spec, data.train_rows, weight_col=None), data


def score_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score, taken as threshold: alerts are the rows that score at least as much.

    Counts are running totals over the distinct scores, best first. Rates are
    as for any 0/1 prediction; rows without a score or a label are left out.
    """
    distinct = (scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
                .groupBy(F.col(score).cast("double").alias("threshold"))
                .agg(F.count_if(F.col(label) == 1).alias("tp"), F.count_if(F.col(label) == 0).alias("fp")))
    curve = running_totals(distinct, ["tp", "fp"], ["threshold"], descending=True)
    curve = stage(curve.select("threshold", F.col("tp_so_far").alias("tp"), F.col("fp_so_far").alias("fp")), "curve")
    whole = curve.agg(F.max("tp").alias("positives"), F.max("fp").alias("negatives"))  # the last point has every row
    return (curve.join(F.broadcast(whole)).withColumn("fn", F.col("positives") - F.col("tp"))
            .withColumn("tn", F.col("negatives") - F.col("fp"))
            .select("threshold", (F.col("tp") + F.col("fp")).alias("alerts"), "tp", "fp", rates.precision().alias("precision"),
                    rates.recall().alias("recall"), rates.f1().alias("f1"), rates.fpr().alias("fpr")))


def fraud_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each alert threshold on the forest's fraud probability catches and costs on the test rows."""
    forest, data = fitted_forest(spark, data_dir)
    scored = forest.transform(data.test).select("label", vector_to_array("probability")[1].alias("score"))
    return score_curve(scored)


def shuffled_features(rows: DataFrame, columns: list[str], names: list[str], key: str = S.KEY, seed=0) -> DataFrame:
    """The rows once per feature, with that feature's values dealt anew among them, and once as they are.

    ``feature`` names the changed one (``none`` for the untouched rows). Rows
    and values are numbered in two orders drawn by hashes of the key, and equal
    numbers meet: every value is used exactly once, on any cluster alike.
    """
    places = numbered(rows.withColumn("_place", seeded_hash(f"{seed}:place", key)), ["_place", key]).drop("_place")
    values = rows.select(F.col(key).alias("_key"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(c).cast("double").alias("_value")) for n, c in zip(names, columns)])).alias("_f"))
    values = values.select("_key", "_f.*").withColumn(
        "_draw", seeded_hash(f"{seed}:value", F.concat_ws(":", "feature", "_key")))
    dealt = numbered(values, ["_draw", "_key"], ["feature"]).select("feature", "_value", "number")
    kept = [c for c in rows.columns if c not in columns]
    changed = places.join(dealt, "number").select("feature", *kept, *[
        F.when(F.col("feature") == n, F.col("_value")).otherwise(F.col(c).cast("double")).alias(c) for n, c in zip(names, columns)])
    same = rows.select(F.lit(UNTOUCHED).alias("feature"), *kept, *[F.col(c).cast("double").alias(c) for c in columns])
    return changed.unionByName(same)


def feature_importance(model: ForestModel, data: PreparedData, seed=0) -> DataFrame:
    """Test counts and F1 with each feature's values shuffled, and how far F1 falls below the untouched rows'."""
    test = data.test.drop("features").select(S.KEY, "label", *data.feature_cols)
    rows = shuffled_features(test, data.feature_cols, data.feature_names, seed=seed)
    scored = model.predicted_counts(data.assembled(rows), by=["feature", "label"])
    found = V.metrics(scored, by=["feature"], rows="n").select("feature", "n", "tn", "fp", "fn", "tp", "f1")
    everything = Window.partitionBy(F.lit(0))  # one row per feature
    untouched = F.max(F.when(F.col("feature") == UNTOUCHED, F.col("f1"))).over(everything)
    return found.withColumn("f1_drop", untouched - F.col("f1"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features the forest relies on, by how much its test F1 falls when one feature is shuffled."""
    return feature_importance(*fitted_forest(spark, data_dir))
