"""Streaming jobs over a data folder: each drains the feed once and returns its result.

The monitors themselves (``fraudlens.streaming.monitors``) take any source
folder and a run folder; rerunning with the same run folder resumes from
the checkpoint. These jobs use a fresh run folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens import schema as S
from fraudlens.plans.scoring import fit_scorer
from fraudlens.storage import run_dir
from fraudlens.streaming import monitors


_DISTINCT = "(SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1)"

# Final results once the whole feed is read, in SQL over the stored tables.
STREAM_FRAUD_MONITOR_SQL = f"""
SELECT step, type, count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS fraud,
       count(*) FILTER (WHERE isFlaggedFraud = 1) AS flagged,
       sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS amount_sum
FROM {_DISTINCT} GROUP BY step, type
"""

STREAM_TYPE_LABEL_COUNTS_SQL = f"SELECT type, isFraud, count(*) AS n FROM {_DISTINCT} GROUP BY type, isFraud"

STREAM_ARRIVAL_MONITOR_SQL = f"""
WITH rec AS (SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS records FROM txn_log GROUP BY 1),
     fst AS (SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS new_txns,
                    count(*) FILTER (WHERE ingest_ts > TIMESTAMP '{S.STEP_ORIGIN}' + (step + 1) * INTERVAL 1 HOUR) AS late,
                    count(*) FILTER (WHERE isFraud = 1) AS fraud
             FROM {_DISTINCT} GROUP BY 1)
SELECT rec.hour_start, records, records - coalesce(new_txns, 0) AS duplicates, coalesce(new_txns, 0) AS new_txns,
       coalesce(late, 0) AS late, coalesce(fraud, 0) AS fraud
FROM rec LEFT JOIN fst USING (hour_start)
"""

STREAM_FLAG_ALERTS_SQL = (
    f"SELECT txn_id, step, nameOrig, nameDest, amount, ingest_ts FROM {_DISTINCT} WHERE isFlaggedFraud = 1")


def _source(data_dir: str, table: str) -> str:
    """A glob matching the table whether stored as one parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


def stream_fraud_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (step, type) counts over the deduplicated feed."""
    run = monitors.StreamRun(run_dir(spark, "stream_fraud_monitor"))
    return monitors.fraud_monitor(spark, _source(data_dir, S.TXN_LOG), run)


def stream_type_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (type, label) counts over the deduplicated feed."""
    run = monitors.StreamRun(run_dir(spark, "stream_type_label_counts"))
    return monitors.type_label_counts(spark, _source(data_dir, S.TXN_LOG), run)


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: records, re-deliveries, new, late and fraud transactions."""
    run = monitors.StreamRun(run_dir(spark, "stream_arrival_monitor"))
    return monitors.arrival_monitor(spark, _source(data_dir, S.TXN_LOG), run)


def stream_flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for flagged transactions, once each."""
    run = monitors.StreamRun(run_dir(spark, "stream_flag_alerts"))
    return monitors.flag_alerts(spark, _source(data_dir, S.TXN_LOG), run)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed predictions for new transactions with the saved encoder and tree."""
    folder = run_dir(spark, "stream_scoring")
    saved = fit_scorer(spark, data_dir, f"{folder}/model")
    run = monitors.StreamRun(f"{folder}/stream")
    return monitors.scoring(spark, _source(data_dir, S.TXN_INCOMING), saved, run)
