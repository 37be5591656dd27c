"""Reports for the people who watch the models and the accounts: drift of the incoming data, accounts that receive fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators.projection import is_missing
from fraudlens.operators.running import running_totals
from fraudlens.plans.profiling import DISTINCT_TXNS_SQL
from fraudlens.sources import tables
from fraudlens.storage import stage

_NUMBERS = [*S.MONEY_COLUMNS, S.FLAG]
#: Numbers that differ by less than about this part of their size are first counted together.
RANGE_WIDTH = 1 / 4000


def _long(df: DataFrame, side: str) -> DataFrame:
    """feature, text, number and the side's count of 1, one row per feature value; missing values are null."""
    number = lambda c: F.when(~is_missing(df, c), F.col(c).cast("double"))
    cells = [F.struct(F.lit(S.TYPE).alias("feature"), F.col(S.TYPE).alias("text"), F.lit(None).cast("double").alias("number"))]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"), number(c).alias("number")) for c in _NUMBERS]
    return df.select(F.inline(F.array(*cells))).select(
        "*", *[F.lit(int(s == side)).cast("long").alias(s) for s in ("history", "incoming")])


def _share(name: str, side: str) -> Column:
    return F.try_divide(F.col(name), F.col(f"{side}_values"))


def _range(number: Column) -> Column:
    """Number of the range that a number is in, in the order of the numbers; amounts of any size get equally fine ranges."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) / RANGE_WIDTH)


def _open_ranges(ranges: DataFrame) -> DataFrame:
    """feature and range of those ranges within which the shares can differ by more than at the end of any range.

    Within a range, each table's share lies between those at its start and its end.
    """
    by_feature = Window.partitionBy("feature")  # as many rows as there are ranges, however large the tables are
    so_far = by_feature.orderBy("range")
    ends = ranges.select("*", *[F.sum(s).over(so_far).alias(f"{s}_end") for s in ("history", "incoming")])
    ends = ends.select("*", *[(F.col(f"{s}_end") - F.col(s)).alias(f"{s}_start") for s in ("history", "incoming")])
    history, incoming = ([_share(f"{s}_{at}", s) for at in ("start", "end")] for s in ("history", "incoming"))
    return ends.select("feature", "range", (F.col("least") < F.col("number")).alias("several"),
                       F.greatest(history[1] - incoming[0], incoming[1] - history[0]).alias("most"),
                       F.max(F.abs(history[1] - incoming[1])).over(by_feature).alias("known")
                       ).where("several AND most > known").select("feature", "range")


def drift(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per feature the shares of missing values and the distance between the two tables' other values.

    Numbers: the largest difference between the shares of values up to any
    number. Types: half the summed differences of the types' shares. Null where
    a table has no value.

    Numbers are first counted by ranges. Single values are counted and sorted
    only in ranges that can hold the largest difference; every other range
    counts as one value, its greatest.
    """
    sides = ["history", "incoming"]
    rows = _long(stage(history.select(S.TYPE, *_NUMBERS), "history"), "history").unionByName(
        _long(stage(incoming.select(S.TYPE, *_NUMBERS), "incoming"), "incoming")).withColumn("range", _range(F.col("number")))
    sums = [F.sum(s).alias(s) for s in sides]
    counts = stage(rows.groupBy("feature", "text", "range").agg(F.min("number").alias("least"), F.max("number").alias("number"), *sums), "ranges")
    there = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("feature").agg(*[F.sum(s).alias(f"{s}_rows") for s in sides],
                                           *[F.coalesce(F.sum(F.when(there, F.col(s))), F.lit(0)).alias(f"{s}_values") for s in sides])
    small = F.broadcast(totals)  # one row per feature
    in_ranges = counts.where(F.col("number").isNotNull())
    opened = F.broadcast(stage(_open_ranges(in_ranges.join(small, "feature")), "open"))  # some of the ranges
    values = rows.join(opened, ["feature", "range"], "left_semi").groupBy("feature", "number").agg(*sums)
    closed = in_ranges.join(opened, ["feature", "range"], "left_anti").select("feature", "number", *sides)
    numbers = running_totals(closed.unionByName(values), sides, ["number"], ["feature"])
    gap = lambda end: F.abs(_share(f"history{end}", "history") - _share(f"incoming{end}", "incoming"))
    distances = (numbers.join(small, "feature").groupBy("feature").agg(F.max(gap("_so_far")).alias("distance"))
                 .unionByName(counts.where(F.col("text").isNotNull()).join(small, "feature")
                              .groupBy("feature").agg((F.sum(gap("")) / 2).alias("distance"))))
    missing = [F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_values"), F.col(f"{s}_rows")).alias(f"{s}_missing") for s in sides]
    return totals.join(distances, "feature", "left").select("feature", *missing, "distance")


def incoming_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the new transactions differ from the history, per model feature."""
    columns = [S.KEY, S.TYPE, *_NUMBERS]
    return drift(tables.distinct_transactions(tables.txn_log(spark, data_dir).select(*columns)),
                 tables.distinct_transactions(tables.txn_incoming(spark, data_dir).select(*columns)))


FRAUD_RECEIVING_ACCOUNTS_SQL = f"""
SELECT nameDest AS account, count(*) AS received, count(*) FILTER (WHERE isFraud = 1) AS fraud,
       sum(amount) FILTER (WHERE isFraud = 1 AND NOT isnan(amount)) AS fraud_amount,
       count(DISTINCT nameOrig) FILTER (WHERE isFraud = 1) AS senders,
       min(step) FILTER (WHERE isFraud = 1) AS first_step, max(step) FILTER (WHERE isFraud = 1) AS last_step
FROM {DISTINCT_TXNS_SQL} WHERE nameDest IS NOT NULL GROUP BY nameDest HAVING fraud > 0
"""


def receiving_accounts(txns: DataFrame) -> DataFrame:
    """Every account that received fraud: how many transactions, how much fraud, from how many senders and when.

    Rows are first counted per receiver and sender, which spreads an account
    that receives a large part of all rows over many tasks; senders are then
    exact counts of those rows.
    """
    fraud = F.col(S.LABEL) == 1
    pairs = txns.where(F.col("nameDest").isNotNull()).groupBy(F.col("nameDest").alias("account"), "nameOrig").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(fraud).alias("fraud"),
        F.sum(F.when(fraud & ~F.isnan("amount"), F.col("amount"))).alias("fraud_amount"),
        F.min(F.when(fraud, F.col(S.STEP))).alias("first_step"), F.max(F.when(fraud, F.col(S.STEP))).alias("last_step"))
    return pairs.groupBy("account").agg(
        F.sum("received").alias("received"), F.sum("fraud").alias("fraud"), F.sum("fraud_amount").alias("fraud_amount"),
        F.count_if(F.col("fraud") > 0).alias("senders"), F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step")).where(F.col("fraud") > 0)


def fraud_receiving_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that received fraudulent transactions, for blocking and investigation."""
    columns = [S.KEY, "nameOrig", "nameDest", S.LABEL, "amount", S.STEP]
    return receiving_accounts(tables.distinct_transactions(tables.txn_log(spark, data_dir).select(*columns)))
