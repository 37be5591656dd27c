"""What accounts did: features from their past week, and where the money of frauds can have gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens import schema as S
from fraudlens.operators.account_history import HISTORY_FEATURES, with_account_history
from fraudlens.operators.money_trail import money_trail
from fraudlens.plans.prepare import staged_transactions
from fraudlens.plans.profiling import DISTINCT_TXNS_SQL
from fraudlens.sources import tables

ACCOUNT_HISTORY_FEATURES_SQL = f"""
WITH t AS {DISTINCT_TXNS_SQL},
sent AS (
    SELECT t.txn_id, count(*) AS sent, coalesce(sum(p.amount) FILTER (WHERE NOT isnan(p.amount)), 0) AS sent_amount
    FROM t JOIN t AS p ON p.nameOrig = t.nameOrig AND p.step BETWEEN t.step - 168 AND t.step - 1 GROUP BY t.txn_id),
received AS (
    SELECT t.txn_id, count(*) AS received, count(DISTINCT p.nameOrig) AS senders
    FROM t JOIN t AS p ON p.nameDest = t.nameDest AND p.step BETWEEN t.step - 168 AND t.step - 1 GROUP BY t.txn_id)
SELECT txn_id, coalesce(sent, 0) AS sent, coalesce(sent_amount, 0) AS sent_amount,
       coalesce(received, 0) AS received, coalesce(senders, 0) AS senders
FROM t LEFT JOIN sent USING (txn_id) LEFT JOIN received USING (txn_id)
"""


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sender and receiver of every transaction did in the week before it."""
    txns = staged_transactions(spark, data_dir, [S.KEY, S.STEP, "nameOrig", "nameDest", "amount"])
    return with_account_history(txns).select(S.KEY, *HISTORY_FEATURES)


def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that money from a fraud can have reached, for freezing and investigation."""
    columns = [S.KEY, S.STEP, "nameOrig", "nameDest", "amount", S.LABEL]
    return money_trail(tables.distinct_transactions(tables.txn_log(spark, data_dir).select(*columns)))
