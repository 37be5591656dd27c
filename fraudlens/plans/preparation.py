"""Feature-preparation jobs: encoders, splits, class weights, bags, feature table.

All jobs work on the distinct transactions of the history. Splits and bags
are seeded hashes of the transaction id, so their results do not depend on
partitioning; ``*_SQL`` constants restate the deterministic ones in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import encoding as E
from fraudlens.operators.ensemble import load_slots
from fraudlens.operators.projection import complete_features
from fraudlens.operators.sampling import (
    TRAIN, bag_columns as choose_columns, bag_fraction, bag_rows as explode_bags, exact_cut,
    random_split_expr,
)
from fraudlens.operators.weights import class_weights as balanced_weights
from fraudlens.operators.weights import with_class_weights as weigh
from fraudlens.plans.prepare import staged_transactions
from fraudlens.plans.profiling import DISTINCT_TXNS_SQL
from fraudlens.sources import tables
from fraudlens.storage import run_dir, stage


def _h_sql(seed) -> str:
    """The seeded 32-bit hash of ``txn_id`` in SQL."""
    return f"CAST('0x' || substr(md5('{seed}:' || CAST(txn_id AS VARCHAR)), 1, 8) AS BIGINT)"


def _distinct(spark, data_dir, *cols):
    return tables.distinct_transactions(tables.txn_log(spark, data_dir).select(*cols))


ENCODE_ALPHABETICAL_SQL = f"""
WITH d AS {DISTINCT_TXNS_SQL},
     dict AS (SELECT type, (row_number() OVER (ORDER BY type) - 1)::INTEGER AS code
              FROM (SELECT DISTINCT type FROM d WHERE type IS NOT NULL))
SELECT d.txn_id, d.type, coalesce(dict.code, -1)::INTEGER AS type_code FROM d LEFT JOIN dict ON d.type = dict.type
"""


def encode_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type as its 0-based sorted position (NULL -> -1), per distinct transaction."""
    txns = staged_transactions(spark, data_dir, [S.KEY, S.TYPE])
    encoder = E.fit_category_encoder(txns, S.TYPE, S.TYPE_CODE, E.ALPHABETICAL)
    return E.encode_alphabetical(txns, encoder).select(S.KEY, S.TYPE, S.TYPE_CODE)


ENCODE_BY_FREQUENCY_SQL = f"""
WITH d AS {DISTINCT_TXNS_SQL},
     dict AS (SELECT type, (row_number() OVER (ORDER BY count(*) DESC, type) - 1)::DOUBLE AS idx
              FROM d WHERE type IS NOT NULL GROUP BY type)
SELECT d.txn_id, d.type, coalesce(dict.idx, (SELECT count(*) FROM dict)::DOUBLE) AS type_index
FROM d LEFT JOIN dict ON d.type = dict.type
"""


def encode_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type as its frequency rank (a nominal index), per distinct transaction."""
    txns = staged_transactions(spark, data_dir, [S.KEY, S.TYPE])
    encoder = E.fit_category_encoder(txns, S.TYPE, S.TYPE_INDEX, E.FREQUENCY)
    return E.encode_by_frequency(txns, encoder).select(S.KEY, S.TYPE, S.TYPE_INDEX)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree job's seven features as ``array<double>`` beside the label."""
    txns = staged_transactions(spark, data_dir, [S.KEY, S.TYPE, *S.MONEY_COLUMNS, S.FLAG, S.LABEL])
    encoder = E.fit_category_encoder(txns, S.TYPE, S.TYPE_INDEX, E.FREQUENCY)
    coded = E.encode_by_frequency(txns, encoder)
    eligible = coded.where(complete_features(coded))
    packed = E.assemble_features(eligible, S.TREE_FEATURES)
    return E.features_as_array(packed).select(S.KEY, "features", F.col(S.LABEL).alias("label"))


ASSEMBLE_FEATURES_SQL = f"""
WITH d AS {DISTINCT_TXNS_SQL},
     dict AS (SELECT type, (row_number() OVER (ORDER BY count(*) DESC, type) - 1)::DOUBLE AS idx
              FROM d WHERE type IS NOT NULL GROUP BY type)
SELECT d.txn_id,
       [amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, isFlaggedFraud::DOUBLE,
        coalesce(dict.idx, (SELECT count(*) FROM dict)::DOUBLE)]::DOUBLE[] AS features,
       isFraud AS label
FROM d LEFT JOIN dict ON d.type = dict.type
WHERE amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
  AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig) AND oldbalanceDest IS NOT NULL
  AND NOT isnan(oldbalanceDest) AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)
"""

RANDOM_SPLIT_SQL = (
    f"SELECT txn_id, CASE WHEN {_h_sql(22)} < 3435973836 THEN 'train' ELSE 'test' END AS split "
    f"FROM (SELECT DISTINCT txn_id FROM txn_log)")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded independent draw per distinct transaction (seed 22, 80/20)."""
    keys = tables.txn_log(spark, data_dir).select(S.KEY).distinct()
    return keys.select(S.KEY, random_split_expr(S.KEY, S.TRAIN_SHARE, S.RANDOM_SPLIT_SEED).alias("split"))


EXACT_SPLIT_SQL = f"""
WITH k AS (SELECT DISTINCT txn_id FROM txn_log),
     r AS (SELECT txn_id, row_number() OVER (ORDER BY {_h_sql(42)}, txn_id) AS rn, count(*) OVER () AS n FROM k)
SELECT txn_id, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""


def _exact_split_keys(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    keys = stage(tables.txn_log(spark, data_dir).select(S.KEY).distinct(), "keys",
                 folder or run_dir(spark, "exact_split"))
    cut = exact_cut(keys, S.KEY, S.TRAIN_SHARE, S.EXACT_SPLIT_SEED)
    return keys.select(S.KEY, cut.expr(S.KEY, S.EXACT_SPLIT_SEED).alias("split"))


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly floor(0.8 n) distinct transactions train, by (hash, id) order (seed 42)."""
    return _exact_split_keys(spark, data_dir)


def _exact_train(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = staged_transactions(spark, data_dir, [S.KEY, S.LABEL], run_dir(spark, "exact_split"))
    cut = exact_cut(txns, S.KEY, S.TRAIN_SHARE, S.EXACT_SPLIT_SEED)
    return txns.where(cut.expr(S.KEY, S.EXACT_SPLIT_SEED) == TRAIN)


_EXACT_TRAIN_SQL = f"""(SELECT d.* FROM {DISTINCT_TXNS_SQL} d JOIN ({EXACT_SPLIT_SQL}) s USING (txn_id)
                       WHERE s.split = 'train')"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT isFraud AS label, count(*) AS n FROM {_EXACT_TRAIN_SQL} GROUP BY isFraud)
SELECT label, n, (SELECT sum(n) FROM c)::DOUBLE / (2 * n) AS weight FROM c
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights per label from the exact split's training rows."""
    weights = balanced_weights(_exact_train(spark, data_dir), S.LABEL)
    return weights.to_df(spark, "label")


WITH_CLASS_WEIGHTS_SQL = f"""
WITH t AS {_EXACT_TRAIN_SQL},
     c AS (SELECT isFraud, count(*) AS n FROM t GROUP BY isFraud)
SELECT t.txn_id, t.isFraud, (SELECT sum(n) FROM c)::DOUBLE / (2 * c.n) AS weight FROM t JOIN c USING (isFraud)
"""


def with_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row of the exact split with its class's balanced weight."""
    train = _exact_train(spark, data_dir)
    return weigh(train, balanced_weights(train, S.LABEL), S.LABEL).select(S.KEY, S.LABEL, "weight")


SPLIT_CLASS_COUNTS_SQL = f"""
WITH d AS {DISTINCT_TXNS_SQL},
     r AS (SELECT txn_id, CASE WHEN {_h_sql(22)} < 3435973836 THEN 'train' ELSE 'test' END AS split FROM d),
     e AS ({EXACT_SPLIT_SQL})
SELECT 'random' AS method, split, isFraud, count(*) AS n FROM d JOIN r USING (txn_id) GROUP BY split, isFraud
UNION ALL
SELECT 'exact', split, isFraud, count(*) FROM d JOIN e USING (txn_id) GROUP BY split, isFraud
"""


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (method, split, label) under the random and the exact split."""
    txns = staged_transactions(spark, data_dir, [S.KEY, S.LABEL], run_dir(spark, "split_counts"))
    cut = exact_cut(txns, S.KEY, S.TRAIN_SHARE, S.EXACT_SPLIT_SEED)
    both = txns.select(
        S.LABEL,
        random_split_expr(S.KEY, S.TRAIN_SHARE, S.RANDOM_SPLIT_SEED).alias("random"),
        cut.expr(S.KEY, S.EXACT_SPLIT_SEED).alias("exact"),
    )
    longform = both.select(S.LABEL, F.inline(F.array(
        F.struct(F.lit("random").alias("method"), F.col("random").alias("split")),
        F.struct(F.lit("exact").alias("method"), F.col("exact").alias("split")))))
    return longform.groupBy("method", "split", S.LABEL).agg(F.count(F.lit(1)).alias("n"))


def _bagged_slots(spark: SparkSession, data_dir: str) -> list[int]:
    slots = load_slots(tables.ensemble_slots(spark, data_dir), "bagged_forest")
    return [s.slot for s in slots if s.bagging]


def bag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form (slot, txn_id, fraction) of each bagged slot's training rows."""
    slots = _bagged_slots(spark, data_dir)
    return explode_bags(_exact_train(spark, data_dir), slots, S.KEY, S.EXACT_SPLIT_SEED)


def bag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bagged slot's feature subset, in feature order."""
    slots = _bagged_slots(spark, data_dir)
    rows = [(s, len(f), f) for s in slots for f in [choose_columns(S.FEATURE_SOURCES, s, S.EXACT_SPLIT_SEED)]]
    return spark.createDataFrame(rows, "slot int, k int, features array<string>")


def bag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bagged slot: fraction, bag rows, fraud rows in the bag and features.

    One pass over the training rows counts every slot's bag at once.
    """
    slots = _bagged_slots(spark, data_dir)
    train = _exact_train(spark, data_dir)
    bags = explode_bags(train, slots, S.KEY, S.EXACT_SPLIT_SEED, keep=[S.LABEL])
    counts = bags.groupBy("slot").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_if(F.col(S.LABEL) == 1).alias("positives"))
    meta = spark.createDataFrame(
        [(s, bag_fraction(s, S.EXACT_SPLIT_SEED), choose_columns(S.FEATURE_SOURCES, s, S.EXACT_SPLIT_SEED))
         for s in slots], "slot int, fraction double, features array<string>")
    return (meta.join(counts, "slot", "left")
            .select("slot", "fraction", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("positives", F.lit(0)).alias("positives"), "features"))


def feature_table_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the prepared model table and return it, read back from disk.

    One row per distinct transaction: both type codes, the raw features and
    label, completeness, and both split assignments.
    """
    folder = output_dir or run_dir(spark, "feature_table")
    txns = staged_transactions(spark, data_dir, folder=f"{folder}/stage")
    alpha = E.fit_category_encoder(txns, S.TYPE, "type_alpha", E.ALPHABETICAL)
    freq = E.fit_category_encoder(txns, S.TYPE, "type_freq", E.FREQUENCY)
    cut = exact_cut(txns, S.KEY, S.TRAIN_SHARE, S.EXACT_SPLIT_SEED)
    coded = E.encode_by_frequency(E.encode_alphabetical(txns, alpha, "type_alpha"), freq, "type_freq")
    table = coded.select(
        S.KEY, "type_alpha", F.col("type_freq").cast("int").alias("type_freq"), *S.MONEY_COLUMNS, S.FLAG, S.LABEL,
        complete_features(coded).alias("complete"),
        random_split_expr(S.KEY, S.TRAIN_SHARE, S.RANDOM_SPLIT_SEED).alias("split_random"),
        cut.expr(S.KEY, S.EXACT_SPLIT_SEED).alias("split_exact"),
    )
    path = f"{folder}/feature_table"
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
