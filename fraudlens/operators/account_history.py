"""What the accounts of a transaction did in the hours before it.

An account may take part in a large share of all transactions, so its rows are
never gathered: they are first summed per account and hour, and the sliding sums
run over those hours. The rows then pick up the sums of their own account and hour.

Distinct senders cannot be summed. But the transactions of one sender to one
receiver form stretches, in which each follows the one before it within the
period. The sender counts from the hour after a stretch begins until its last
transaction leaves the period. Stretches do not overlap, so those begun less
those that have left, both summed per receiver and hour, are the distinct senders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import schema as S

PERIOD_HOURS = 7 * 24
HISTORY_FEATURES = ["sent", "sent_amount", "received", "senders"]


def sent_before(txns: DataFrame, hours: int = PERIOD_HOURS) -> DataFrame:
    """nameOrig, step, ``sent`` and ``sent_amount``: the account's transactions in the ``hours`` before each of its steps.

    Steps without any are left out.
    """
    before = Window.partitionBy("nameOrig").orderBy(S.STEP).rangeBetween(-hours, -1)
    hourly = txns.groupBy("nameOrig", S.STEP).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("total"))
    return hourly.select("nameOrig", S.STEP, F.sum("n").over(before).alias("sent"),
                         F.sum("total").over(before).alias("sent_amount")).where("sent > 0")


def received_before(txns: DataFrame, hours: int = PERIOD_HOURS) -> DataFrame:
    """nameDest, step, ``received`` and ``senders``: transactions to the account in the ``hours`` before each step, and who sent them.

    Steps without any are left out.
    """
    pairs = txns.where(F.col("nameDest").isNotNull()).groupBy("nameDest", "nameOrig", S.STEP).agg(F.count(F.lit(1)).alias("n"))
    by_pair = Window.partitionBy("nameDest", "nameOrig").orderBy(S.STEP)
    # a row without a step comes first and is in one stretch with the next
    begins = F.coalesce(F.col(S.STEP) - F.lag(S.STEP).over(by_pair) > hours, F.lag("n").over(by_pair).isNull())
    ends = F.coalesce(F.lead(S.STEP).over(by_pair) - F.col(S.STEP) > hours, F.lead("n").over(by_pair).isNull())
    hourly = pairs.select("nameDest", S.STEP, "n", begins.alias("begins"), ends.alias("ends")).groupBy("nameDest", S.STEP).agg(
        F.sum("n").alias("n"), F.count_if("begins").alias("begun"), F.count_if("ends").alias("ended"))
    by_hour = Window.partitionBy("nameDest").orderBy(S.STEP)
    until = lambda name, ago: F.coalesce(F.sum(name).over(by_hour.rangeBetween(Window.unboundedPreceding, -ago)), F.lit(0))
    return hourly.select("nameDest", S.STEP, (until("n", 1) - until("n", hours + 1)).alias("received"),
                         (until("begun", 1) - until("ended", hours + 1)).alias("senders")).where("senders > 0")


def with_account_history(txns: DataFrame, hours: int = PERIOD_HOURS) -> DataFrame:
    """Add the history of both accounts to distinct transactions.

    ``sent`` and ``sent_amount`` describe the sender's own transactions in the
    ``hours`` steps before the row's step, ``received`` and ``senders`` those to
    the same receiver. Transactions of the same step do not count. Missing
    amounts add nothing; a missing receiver has no history (0 and 0). Without a
    sender or a step, ``sent`` and ``sent_amount`` are null.
    """
    known = F.col("nameOrig").isNotNull() & F.col(S.STEP).isNotNull()
    return (txns.join(received_before(txns, hours), ["nameDest", S.STEP], "left")
            .join(sent_before(txns, hours), ["nameOrig", S.STEP], "left")
            .select(*txns.columns, *[F.when(known, F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("sent", "sent_amount")],
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("received", "senders")]))
