"""Profiling jobs over the transaction history and the incoming feed.

Each job reads the tables of a data folder and returns a lazy DataFrame.
"As stored" jobs count re-deliveries as rows; "distinct" jobs count each
transaction once. The ``*_SQL`` constants state the same results in plain
SQL over the tables (registered as views under their names); the tests
compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import profile as P
from fraudlens.operators import projection as J
from fraudlens.sources import tables

# Distinct transactions in SQL: re-deliveries are identical, keep one per id.
DISTINCT_TXNS_SQL = "(SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1)"

_MISSING_ANY_SQL = " OR ".join(
    [f"{c} IS NULL" for c in ("txn_id", "step", "type", "nameOrig", "nameDest", "isFraud", "isFlaggedFraud",
                               "ingest_ts")]
    + [f"{c} IS NULL OR isnan({c})" for c in S.MONEY_COLUMNS]
)


def _log(spark, data_dir):
    return tables.txn_log(spark, data_dir)


def _distinct(spark, data_dir):
    return tables.distinct_transactions(tables.txn_log(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM txn_log"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the history, re-deliveries included."""
    return P.row_count(_log(spark, data_dir))


HAS_MISSING_SQL = f"SELECT coalesce(bool_or({_MISSING_ANY_SQL}), false) AS any_missing FROM txn_log"


def has_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any cell of the history is NULL or a NaN double."""
    return P.has_missing(_log(spark, data_dir))


NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if c in S.MONEY_COLUMNS else ''})"
    f"::BIGINT AS non_missing FROM txn_log"
    for i, c in enumerate(S.TXN_LOG_SCHEMA.fieldNames())
)


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing values per column, in table order."""
    return P.non_null_counts(_log(spark, data_dir))


def _quality_sql(c: str, dtype: str) -> str:
    nans = f"count(*) FILTER (WHERE isnan({c}))" if dtype == "double" else "0"
    zeros = f"count(*) FILTER (WHERE {c} = 0)" if dtype in ("double", "int", "bigint") else "NULL"
    return (f"SELECT '{c}' AS column, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
            f"({nans})::BIGINT AS nans, ({zeros})::BIGINT AS zeros FROM txn_log")


COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _quality_sql(f.name, f.dataType.simpleString()) for f in S.TXN_LOG_SCHEMA.fields
)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, NaN values and zeros per column."""
    return P.column_quality_profile(_log(spark, data_dir))


CATEGORY_COUNTS_SQL = "SELECT type, count(*) AS n FROM txn_log GROUP BY type"


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per type value, exact as stored; NULL its own group."""
    return P.category_counts(_log(spark, data_dir), S.TYPE)


LABEL_CATEGORY_COUNTS_SQL = "SELECT isFraud, type, count(*) AS n FROM txn_log GROUP BY isFraud, type"


def label_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per (label, type)."""
    return P.label_category_counts(_log(spark, data_dir))


POSITIVE_CATEGORY_COUNTS_SQL = (
    "SELECT isFraud, type, count(*) AS n FROM txn_log WHERE isFraud = 1 GROUP BY isFraud, type")


def positive_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fraud rows per type."""
    return P.positive_category_counts(_log(spark, data_dir))


POSITIVE_RATE_SQL = (
    "SELECT count(*) FILTER (WHERE isFraud = 1) AS fraud, count(*) AS total, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE isFraud = 1))::DOUBLE / count(*) END AS rate "
    "FROM txn_log")


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows, all rows and their ratio, over stored rows."""
    return P.positive_rate(_log(spark, data_dir))


PREVIEW_SQL = (
    "SELECT row_number() OVER (ORDER BY ingest_ts, txn_id)::INTEGER AS rn, * "
    "FROM txn_log ORDER BY ingest_ts, txn_id LIMIT 5")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stored rows in feed order (ingest time, then id)."""
    return P.preview(_log(spark, data_dir), 5)


VALUE_COUNTS_SQL = (
    "SELECT row_number() OVER (ORDER BY count(*) DESC, type)::INTEGER AS rank, type, count(*) AS n "
    "FROM txn_log WHERE type IS NOT NULL GROUP BY type")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null type values, most frequent first, with their rank."""
    return P.value_counts(_log(spark, data_dir), S.TYPE)


FILTER_POSITIVE_SQL = "SELECT * FROM txn_log WHERE isFraud = 1"


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fraud row, all columns."""
    return J.filter_positive(_log(spark, data_dir))


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (step, nameOrig, nameDest) FROM txn_log"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history without the hour and both account ids."""
    return J.drop_columns(_log(spark, data_dir))


RENAME_LABEL_SQL = (
    "SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, "
    "newbalanceDest, isFraud AS label, isFlaggedFraud, ingest_ts FROM txn_log")


def rename_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with ``isFraud`` renamed to ``label``."""
    return J.rename_label(_log(spark, data_dir), S.LABEL, "label")


SELECT_FEATURES_LABEL_SQL = (
    "SELECT txn_id, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, "
    "isFlaggedFraud, isFraud AS label FROM txn_log")


def select_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, default features (all but key, label, unused and ingest time), label."""
    dropped = J.drop_columns(_log(spark, data_dir))
    return J.select_features_label(dropped, S.LABEL)


TRANSACTION_PROFILE_REPORT_SQL = f"""
WITH base AS (
  SELECT isFraud, type, count(*) AS n, count(*) FILTER (WHERE {_MISSING_ANY_SQL}) AS m
  FROM txn_log GROUP BY isFraud, type
), sections AS (
  SELECT 'rows' AS section, NULL::VARCHAR AS type, NULL::INTEGER AS label, coalesce(sum(n), 0) AS n FROM base
  UNION ALL SELECT 'missing', NULL, NULL, coalesce(sum(m), 0) FROM base
  UNION ALL SELECT 'by_type', type, NULL, sum(n) FROM base GROUP BY type
  UNION ALL SELECT 'by_label_type', type, isFraud, n FROM base
  UNION ALL SELECT 'fraud_by_type', type, isFraud, n FROM base WHERE isFraud = 1
  UNION ALL SELECT 'fraud_rate', NULL, 1, coalesce(sum(n), 0) FROM base WHERE isFraud = 1
)
SELECT section, type, label, n::BIGINT AS n,
       CASE WHEN (SELECT n FROM sections WHERE section = 'rows') = 0 THEN NULL
            ELSE n::DOUBLE / (SELECT n FROM sections WHERE section = 'rows') END AS share
FROM sections
"""


def transaction_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows with missing cells, counts by type and label, fraud rate."""
    return P.transaction_profile_report(_log(spark, data_dir))


FRAUD_TYPE_RANKING_SQL = f"""
WITH c AS (SELECT type, count(*) AS n FROM {DISTINCT_TXNS_SQL} WHERE isFraud = 1 GROUP BY type),
     s AS (SELECT type, n, n::DOUBLE / sum(n) OVER () AS share FROM c)
SELECT row_number() OVER (ORDER BY n DESC, type)::INTEGER AS rank, type, n, share FROM s WHERE type IS NOT NULL
"""


def fraud_type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types ranked by distinct fraud transactions, with their share of all fraud.

    Re-deliveries are identical, so the label filter runs before the
    deduplication and only fraud rows are shuffled.
    """
    fraud = J.filter_positive(_log(spark, data_dir)).select(S.KEY, S.TYPE, S.LABEL)
    return P.fraud_type_ranking(tables.distinct_transactions(fraud))


_LATE_US = (f"(epoch_us(ingest_ts) - epoch_us(TIMESTAMP '{S.STEP_ORIGIN}' + step * INTERVAL 1 HOUR))")
LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS (SELECT {_LATE_US} AS late, isFraud FROM {DISTINCT_TXNS_SQL}),
b AS (SELECT CASE WHEN late <= 0 THEN 'in_hour' WHEN late <= 86400000000 THEN 'within_day'
                  WHEN late <= 259200000000 THEN 'within_3_days' ELSE 'later' END AS band, isFraud FROM d),
bands AS (SELECT * FROM (VALUES ('in_hour'), ('within_day'), ('within_3_days'), ('later')) t(band))
SELECT bands.band, count(b.band)::BIGINT AS n, count(*) FILTER (WHERE b.isFraud = 1)::BIGINT AS fraud
FROM bands LEFT JOIN b ON bands.band = b.band GROUP BY bands.band
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions and fraud per lateness band after the step's hour."""
    return P.late_arrival_profile(_distinct(spark, data_dir).select(S.STEP, S.INGEST_TS, S.LABEL))


def amount_quantiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles (50, 90, 99) per label, distinct transactions."""
    amount = F.col("amount")
    known = _log(spark, data_dir).where(amount.isNotNull() & ~F.isnan(amount)).select(S.KEY, S.LABEL, "amount")
    return P.amount_quantiles_by_label(tables.distinct_transactions(known))


def distinct_accounts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and approximate distinct senders and receivers per type."""
    return P.distinct_accounts_by_type(_log(spark, data_dir))


UNSEEN_CATEGORIES_SQL = (
    "SELECT type, count(DISTINCT txn_id) AS n FROM txn_incoming WHERE type IS NOT NULL "
    "AND type NOT IN (SELECT type FROM txn_log WHERE type IS NOT NULL) GROUP BY type")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming type values the history never had, with distinct transactions."""
    return P.unseen_categories(tables.txn_incoming(spark, data_dir), _log(spark, data_dir))
