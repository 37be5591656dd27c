"""Readers for the tables of a data folder.

Every reader returns a lazy DataFrame over parquet, so Catalyst prunes the
columns and pushes filters into the scan of whatever a job selects later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens import schema as S


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled transaction history, as stored (re-deliveries included)."""
    return read_table(spark, data_dir, S.TXN_LOG)


def txn_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, unlabelled transactions, as stored."""
    return read_table(spark, data_dir, S.TXN_INCOMING)


def txn_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV drops, one row per text line."""
    return read_table(spark, data_dir, S.TXN_CSV_LINES)


def model_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model settings, one row per named model."""
    return read_table(spark, data_dir, S.MODEL_SPECS)


def ensemble_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble membership, one row per (ensemble, slot)."""
    return read_table(spark, data_dir, S.ENSEMBLE_SLOTS)


def distinct_transactions(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """One row per key.

    Re-deliveries of a transaction are identical copies, so keeping any one of
    them is exact. Spark plans this as a partial (map-side) deduplication
    followed by one hash shuffle on the key; keys are near-unique, so the
    shuffle cannot skew.
    """
    return df.dropDuplicates([key])
