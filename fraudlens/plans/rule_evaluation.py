"""Evaluation jobs for rule-based predictions over distinct transactions.

The operator's live flag (``isFlaggedFraud``) is scored against the label,
and four simple fraud rules are combined by majority vote. These jobs use
the same evaluation operators as the model jobs, on predictions whose
correct values can be stated in SQL (``*_SQL`` constants).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.functions.vote import majority_vote as vote_expr
from fraudlens.operators import evaluation as V
from fraudlens.plans.profiling import DISTINCT_TXNS_SQL
from fraudlens.sources import tables


def _flag_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = tables.distinct_transactions(tables.txn_log(spark, data_dir).select(S.KEY, S.LABEL, S.FLAG))
    return txns.select(F.col(S.LABEL).alias("label"), F.col(S.FLAG).alias("prediction"))


_COUNTS_SQL = f"""SELECT count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 0) AS tn,
       count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 1) AS fp,
       count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 0) AS fn,
       count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS tp,
       count(*) AS n
FROM {DISTINCT_TXNS_SQL}"""


def _div(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({num})::DOUBLE / ({den}) END"


CONFUSION_COUNTS_SQL = f"SELECT tn, fp, fn, tp FROM ({_COUNTS_SQL})"


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN and TP of the live flag."""
    return V.confusion_counts(_flag_scored(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM c UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted cells of the live flag, all four present."""
    return V.confusion_matrix(_flag_scored(spark, data_dir))


ACCURACY_SQL = f"SELECT {_div('tp + tn', 'tn + fp + fn + tp')} AS accuracy FROM ({_COUNTS_SQL})"
PRECISION_SQL = f"SELECT {_div('tp', 'tp + fp')} AS precision FROM ({_COUNTS_SQL})"
RECALL_SQL = f"SELECT {_div('tp', 'tp + fn')} AS recall FROM ({_COUNTS_SQL})"
SPECIFICITY_SQL = f"SELECT {_div('tn', 'tn + fp')} AS specificity FROM ({_COUNTS_SQL})"
F1_SQL = f"SELECT {_div('2 * tp', '2 * tp + fp + fn')} AS f1 FROM ({_COUNTS_SQL})"
ROC_POINT_SQL = f"SELECT {_div('fp', 'fp + tn')} AS fpr, {_div('tp', 'tp + fn')} AS tpr FROM ({_COUNTS_SQL})"


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions whose flag matches the label."""
    return V.single_rate(_flag_scored(spark, data_dir), "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged transactions that are fraud."""
    return V.single_rate(_flag_scored(spark, data_dir), "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fraud transactions that are flagged."""
    return V.single_rate(_flag_scored(spark, data_dir), "recall")


def specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of legitimate transactions that are not flagged."""
    return V.single_rate(_flag_scored(spark, data_dir), "specificity")


def f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonic mean of the flag's precision and recall."""
    return V.single_rate(_flag_scored(spark, data_dir), "f1")


def roc_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates of the flag's single operating point."""
    return V.metrics(_flag_scored(spark, data_dir)).select("fpr", "tpr")


def _rates_sql(counts: str, keys: str) -> str:
    return (f"SELECT {keys}, n, tn, fp, fn, tp, {_div('tp + tn', 'n')} AS accuracy, "
            f"{_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall, "
            f"{_div('tn', 'tn + fp')} AS specificity, {_div('2 * tp', '2 * tp + fp + fn')} AS f1, "
            f"{_div('fp', 'fp + tn')} AS fpr, {_div('tp', 'tp + fn')} AS tpr FROM ({counts})")


def _cells_sql(pred: str) -> str:
    return (f"count(*) AS n, count(*) FILTER (WHERE isFraud = 0 AND ({pred}) = 0) AS tn, "
            f"count(*) FILTER (WHERE isFraud = 0 AND ({pred}) = 1) AS fp, "
            f"count(*) FILTER (WHERE isFraud = 1 AND ({pred}) = 0) AS fn, "
            f"count(*) FILTER (WHERE isFraud = 1 AND ({pred}) = 1) AS tp")


# Stand-in models: the live flag, a drained-account rule, and both constants.
_DRAINED_SQL = "CASE WHEN type IN ('TRANSFER', 'CASH_OUT') AND newbalanceOrig = 0 THEN 1 ELSE 0 END"
METRICS_BY_MODEL_SQL = " UNION ALL ".join(
    _rates_sql(f"SELECT '{name}' AS model, {_cells_sql(pred)} FROM {DISTINCT_TXNS_SQL}", "model")
    for name, pred in (("flagged", "isFlaggedFraud"), ("drained", _DRAINED_SQL),
                       ("all_negative", "0"), ("all_positive", "1"))
)


def drained_rule() -> Column:
    """1 for a TRANSFER or CASH_OUT that leaves the sender at 0 (NULL counts as no)."""
    hit = F.col(S.TYPE).isin("TRANSFER", "CASH_OUT") & (F.col("newbalanceOrig") == 0)
    return F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0)


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rates of four stand-in predictions, all in one pass."""
    txns = tables.distinct_transactions(tables.txn_log(spark, data_dir))
    preds = {"flagged": F.col(S.FLAG), "drained": drained_rule(), "all_negative": F.lit(0),
             "all_positive": F.lit(1)}
    return V.metrics_by(txns.withColumnRenamed(S.LABEL, "label"), preds, "label")


FLAGGED_RULE_EVALUATION_SQL = (
    _rates_sql(f"SELECT 'all' AS scope, NULL::VARCHAR AS type, {_cells_sql('isFlaggedFraud')} "
               f"FROM {DISTINCT_TXNS_SQL}", "scope, type")
    + " UNION ALL "
    + _rates_sql(f"SELECT 'type' AS scope, type, {_cells_sql('isFlaggedFraud')} FROM {DISTINCT_TXNS_SQL} "
                 f"GROUP BY type", "scope, type"))


def flagged_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live flag's counts and rates overall and per type.

    Both scopes come from one per-type aggregate; the overall row sums it.
    """
    scored = tables.distinct_transactions(
        tables.txn_log(spark, data_dir).select(S.KEY, S.TYPE, S.LABEL, S.FLAG))
    per_type = V.metrics(scored, S.LABEL, S.FLAG, by=[S.TYPE])
    counts = ["n", "tn", "fp", "fn", "tp"]
    overall = per_type.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    from fraudlens.functions.rates import rate_columns

    overall = overall.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias(S.TYPE),
                             *counts, *rate_columns())
    typed = per_type.select(F.lit("type").alias("scope"), S.TYPE, *counts, *rate_columns())
    return overall.unionByName(typed)


# The four rules over a distinct transaction, each 1 when true and 0 when false or NULL.
RULES_SQL = [
    "CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END",
    "CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 1 ELSE 0 END",
    "CASE WHEN amount > 50 THEN 1 ELSE 0 END",
    "CASE WHEN oldbalanceOrg < 100 THEN 1 ELSE 0 END",
]


def rule_votes() -> Column:
    """``[v0, v1, v2, v3]``: drained sender, risky type, amount > 50, low opening balance.

    NaN compares as neither equal nor ordered here, as in IEEE arithmetic.
    """
    def as_vote(cond: Column, col: str) -> Column:
        ok = F.col(col).isNotNull() & ~F.isnan(F.col(col)) if col != S.TYPE else F.col(col).isNotNull()
        return F.when(ok & cond, 1).otherwise(0)

    return F.array(
        as_vote(F.col("newbalanceOrig") == 0, "newbalanceOrig"),
        as_vote(F.col(S.TYPE).isin("TRANSFER", "CASH_OUT"), S.TYPE),
        as_vote(F.col("amount") > 50, "amount"),
        as_vote(F.col("oldbalanceOrg") < 100, "oldbalanceOrg"),
    )


_VOTES_SQL = ("CASE WHEN (v0 + v1 + v2 + v3) > 2 THEN 1 WHEN (v0 + v1 + v2 + v3) < 2 THEN 0 ELSE v0 END")
_RULE_COLUMNS_SQL = ", ".join(
    f"CASE WHEN isnan({c}) THEN 0 ELSE {rule} END AS v{i}" if c else f"{rule} AS v{i}"
    for i, (rule, c) in enumerate(zip(RULES_SQL, ("newbalanceOrig", None, "amount", "oldbalanceOrg"))))
_VOTED_SQL = f"SELECT *, {_VOTES_SQL} AS vote FROM (SELECT txn_id, isFraud, {_RULE_COLUMNS_SQL} FROM {DISTINCT_TXNS_SQL})"

MAJORITY_VOTE_SQL = f"SELECT txn_id, [v0, v1, v2, v3]::INTEGER[] AS votes, vote::INTEGER AS vote FROM ({_VOTED_SQL})"


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four rule votes per distinct transaction and their majority (ties to v0)."""
    txns = tables.distinct_transactions(tables.txn_log(spark, data_dir))
    voted = txns.select(S.KEY, rule_votes().alias("votes"))
    return voted.withColumn("vote", vote_expr("votes"))


RULE_MEMBER_VOTE_SQL = " UNION ALL ".join(
    _rates_sql(f"SELECT '{name}' AS model, {_cells_sql(col)} FROM ({_VOTED_SQL})", "model")
    for name, col in (("v0", "v0"), ("v1", "v1"), ("v2", "v2"), ("v3", "v3"), ("vote", "vote")))


def rule_member_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rates of each rule alone and of their majority vote."""
    txns = tables.distinct_transactions(tables.txn_log(spark, data_dir))
    voted = txns.select(F.col(S.LABEL).alias("label"), rule_votes().alias("votes"))
    voted = voted.withColumn("vote", vote_expr("votes"))
    preds = {f"v{i}": F.col("votes")[i] for i in range(4)}
    preds["vote"] = F.col("vote")
    return V.metrics_by(voted, preds, "label")
