"""Restart-safe Structured Streaming monitors over the transaction feed.

Every monitor reads a folder (or file) of parquet transactions as a stream,
keeps its progress in a checkpoint folder and writes through a sink that is
exactly-once across restarts:

* aggregate monitors run in complete mode and write each micro-batch's full
  result with ``foreachBatch`` as an overwrite, so a re-run batch rewrites the
  same table;
* alert and scoring streams append through the file sink, whose commit log
  records each batch once.

Re-deliveries are exact copies (same id and same ingest time). By default
they are dropped by ``dropDuplicates(txn_id)``, exact for any delivery order.
For a feed whose files arrive in ingest-time order, a ``horizon`` bounds the
dedup state: ``dropDuplicates(txn_id, ingest time)`` under a watermark forgets
ids once the newest arrival is that far past them, and a copy arriving even
later is dropped as late data, which is the same outcome.

Aggregates group by event hour (``step``) and type with no watermark on the
event time: a transaction arriving days late still counts in its hour. Their
state is one row per group, small however long the feed runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.plans.scoring import SavedScorer, score_transactions

DEFAULT_HORIZON = None  # exact for any order; set e.g. "1 day" for ordered feeds


@dataclass
class StreamRun:
    """Where a monitor keeps its checkpoint and writes its result."""

    output_dir: str

    @property
    def checkpoint(self) -> str:
        return f"{self.output_dir}/checkpoint"

    @property
    def result(self) -> str:
        return f"{self.output_dir}/result"


#: Files read in one micro-batch unless a job asks for another number.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, schema=S.TXN_LOG_SCHEMA, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest files first.

    Spark's file source skips files that are a week older than the newest one it
    has seen; the age limit is set to a century, so a file that is copied in late
    with its old date is still read.
    """
    return (spark.readStream.schema(schema).option("maxFileAge", "36500d")
            .option("maxFilesPerTrigger", max_files or FILES_PER_BATCH).parquet(path))


ARRIVAL = "_arrival"


def first_deliveries(stream: DataFrame, horizon: str | None = DEFAULT_HORIZON) -> DataFrame:
    """Drop re-deliveries: one row per transaction, at its first delivery.

    With ``horizon=None`` the stream keeps every id it has seen (exact for
    any delivery order; state grows with the number of transactions, so use
    the RocksDB state store). With a horizon, ids are forgotten once the
    newest ingest time is ``horizon`` past them: bounded state, exact when
    files arrive in ingest-time order. The watermark needs a zoned timestamp,
    so the ingest time is read as one in the session time zone.
    """
    if horizon is None:
        return stream.dropDuplicates([S.KEY])
    timed = stream.withColumn(ARRIVAL, F.col(S.INGEST_TS).cast("timestamp"))
    return timed.withWatermark(ARRIVAL, horizon).dropDuplicates([S.KEY, ARRIVAL]).drop(ARRIVAL)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_complete(result: DataFrame, run: StreamRun, name: str) -> None:
    """Run a complete-mode aggregate until the source is drained (restartable)."""
    query = (result.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(f"{run.result}/{name}"))
             .option("checkpointLocation", f"{run.checkpoint}/{name}").trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_append(result: DataFrame, run: StreamRun, name: str) -> None:
    """Append rows to a parquet file sink until the source is drained (restartable)."""
    query = (result.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", f"{run.checkpoint}/{name}").trigger(availableNow=True)
             .start(f"{run.result}/{name}"))
    query.awaitTermination()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:  # nothing written yet: the stream had no rows
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ------------------------------------------------------------------ monitors

FRAUD_MONITOR_SCHEMA = "step int, type string, n bigint, fraud bigint, flagged bigint, amount_sum double"


def fraud_monitor(spark: SparkSession, source: str, run: StreamRun, horizon: str | None = DEFAULT_HORIZON,
                  max_files: int | None = None) -> DataFrame:
    """Per (step, type): transactions, fraud, flagged and summed amount."""
    txns = first_deliveries(read_stream(spark, source, max_files=max_files), horizon)
    amount = F.col("amount")
    counts = txns.groupBy(S.STEP, S.TYPE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(S.LABEL) == 1).alias("fraud"),
        F.count_if(F.col(S.FLAG) == 1).alias("flagged"),
        F.sum(F.when(amount.isNotNull() & ~F.isnan(amount), amount)).alias("amount_sum"),
    )
    run_complete(counts, run, "fraud_monitor")
    return _read(spark, f"{run.result}/fraud_monitor", FRAUD_MONITOR_SCHEMA)


TYPE_LABEL_SCHEMA = "type string, isFraud int, n bigint"


def type_label_counts(spark: SparkSession, source: str, run: StreamRun, horizon: str | None = DEFAULT_HORIZON,
                      max_files: int | None = None) -> DataFrame:
    """Running transaction counts per (type, label)."""
    txns = first_deliveries(read_stream(spark, source, max_files=max_files), horizon)
    counts = txns.groupBy(S.TYPE, S.LABEL).agg(F.count(F.lit(1)).alias("n"))
    run_complete(counts, run, "type_label_counts")
    return _read(spark, f"{run.result}/type_label_counts", TYPE_LABEL_SCHEMA)


ARRIVAL_SCHEMA = ("hour_start timestamp_ntz, records bigint, duplicates bigint, new_txns bigint, "
                  "late bigint, fraud bigint")


def _hour_start():
    # built from the stored fields: date_trunc would go through the session's time zone
    ts = F.col(S.INGEST_TS)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)).alias("hour_start")


def arrival_monitor(spark: SparkSession, source: str, run: StreamRun, horizon: str | None = DEFAULT_HORIZON,
                    max_files: int | None = None) -> DataFrame:
    """Per arrival hour: records, re-deliveries, new transactions, late ones and fraud.

    Two restartable queries share the source: one counts every delivered
    record per hour, the other counts first deliveries; the result joins their
    small per-hour tables. A transaction is late when it arrives more than an
    hour after the end of its event hour.
    """
    stream = read_stream(spark, source, max_files=max_files)
    records = stream.groupBy(_hour_start()).agg(F.count(F.lit(1)).alias("records"))
    run_complete(records, run, "records")
    late = F.col(S.INGEST_TS) > F.expr(f"timestampadd(HOUR, {S.STEP} + 1, TIMESTAMP_NTZ '{S.STEP_ORIGIN}')")
    fresh = first_deliveries(read_stream(spark, source, max_files=max_files), horizon)
    firsts = fresh.groupBy(_hour_start()).agg(
        F.count(F.lit(1)).alias("new_txns"),
        F.count_if(late).alias("late"),
        F.count_if(F.col(S.LABEL) == 1).alias("fraud"),
    )
    run_complete(firsts, run, "first_deliveries")
    rec = _read(spark, f"{run.result}/records", "hour_start timestamp_ntz, records bigint")
    fst = _read(spark, f"{run.result}/first_deliveries",
                "hour_start timestamp_ntz, new_txns bigint, late bigint, fraud bigint")
    joined = rec.join(fst, "hour_start", "left")
    return joined.select(
        "hour_start", "records",
        (F.col("records") - F.coalesce("new_txns", F.lit(0))).alias("duplicates"),
        F.coalesce("new_txns", F.lit(0)).alias("new_txns"),
        F.coalesce("late", F.lit(0)).alias("late"),
        F.coalesce("fraud", F.lit(0)).alias("fraud"),
    )


ALERT_SCHEMA = "txn_id bigint, step int, nameOrig string, nameDest string, amount double, ingest_ts timestamp_ntz"


def flag_alerts(spark: SparkSession, source: str, run: StreamRun, horizon: str | None = DEFAULT_HORIZON,
                max_files: int | None = None) -> DataFrame:
    """One alert per flagged transaction at its first delivery, appended exactly once."""
    stream = read_stream(spark, source, max_files=max_files).where(F.col(S.FLAG) == 1)
    alerts = first_deliveries(stream, horizon).select(S.KEY, S.STEP, "nameOrig", "nameDest", "amount", S.INGEST_TS)
    run_append(alerts, run, "alerts")
    return _read(spark, f"{run.result}/alerts", ALERT_SCHEMA)


SCORES_SCHEMA = "txn_id bigint, step int, type string, status string, prediction int"


def scoring(spark: SparkSession, source: str, saved: SavedScorer, run: StreamRun, horizon: str | None = DEFAULT_HORIZON,
            max_files: int | None = None) -> DataFrame:
    """Score new transactions as they arrive with the saved encoder and tree."""
    encoder, model = saved.load()
    stream = first_deliveries(read_stream(spark, source, S.TXN_INCOMING_SCHEMA, max_files), horizon)
    run_append(score_transactions(stream, encoder, model), run, "scores")
    return _read(spark, f"{run.result}/scores", SCORES_SCHEMA)
