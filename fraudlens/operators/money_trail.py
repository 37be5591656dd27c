"""Accounts that money from marked transactions can have reached through later transfers.

A trail goes on whenever an account sends something in a later step than it was
reached. The search runs in rounds, one more transfer in each. A round only
follows the accounts that were reached for the first time or earlier than
known, and of their transfers only those that this opens up, so each transfer is
followed once over all rounds. The accounts' state is written after each round:
plans stay short, and a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.storage import stage


def reached_accounts(transfers: DataFrame, starts: DataFrame) -> DataFrame:
    """account, ``hops`` (fewest transactions to it) and ``arrival`` (earliest step in which it is reached).

    ``transfers`` and ``starts`` hold nameOrig, nameDest and step; every trail
    begins with one of ``starts``. Equal transfers may repeat.
    """
    none = F.lit(None).cast("int")
    # only accounts that receive something can pass it on; most senders never do
    receivers = transfers.select(F.col("nameDest").alias("nameOrig")).distinct()
    onward = stage(transfers.join(receivers, "nameOrig", "left_semi").select("nameOrig", "nameDest", S.STEP).distinct(), "onward")
    state = stage(starts.groupBy(F.col("nameDest").alias("account")).agg(F.min(S.STEP).alias("arrival"))
                  .select("account", F.lit(1).alias("hops"), "arrival", none.alias("before")), "reached_1")
    hops = 1
    while True:
        news = state.where("before IS NULL OR arrival < before").select(F.col("account").alias("nameOrig"), "arrival", "before")
        if news.isEmpty():
            return state.select("account", "hops", "arrival")
        hops += 1
        opened = F.col(S.STEP) > F.col("arrival"), F.col("before").isNull() | (F.col(S.STEP) <= F.col("before"))
        found = (onward.join(news, "nameOrig").where(opened[0] & opened[1])
                 .select(F.col("nameDest").alias("account"), F.lit(hops).alias("hops"), none.alias("before"), F.col(S.STEP).alias("found")))
        known = state.select("account", "hops", F.col("arrival").alias("before"), none.alias("found"))
        state = stage(known.unionByName(found).groupBy("account").agg(
            F.min("hops").alias("hops"), F.least(F.min("before"), F.min("found")).alias("arrival"), F.min("before").alias("before")),
            f"reached_{hops}")


def money_trail(txns: DataFrame) -> DataFrame:
    """One row per account at the end of a trail of distinct transactions that begins with a fraudulent one.

    account, ``hops``, ``first_step`` (earliest step in which a trail ends
    there), and number and ``amount`` of the ``transactions`` that end one.
    Missing amounts add nothing; transactions without a receiver take no part.
    """
    moves = stage(txns.where(F.col("nameDest").isNotNull()).select("nameOrig", "nameDest", S.STEP, "amount", S.LABEL), "moves")
    fraud = F.col(S.LABEL) == 1
    reached = reached_accounts(moves, moves.where(fraud))
    sender = reached.select(F.col("account").alias("nameOrig"), "arrival")
    ends = moves.join(sender, "nameOrig", "left").where(fraud | (F.col(S.STEP) > F.col("arrival")))
    return ends.groupBy(F.col("nameDest").alias("account")).agg(
        F.min(S.STEP).alias("first_step"), F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("amount"),
    ).join(reached.select("account", "hops"), "account").select("account", "hops", "first_step", "transactions", "amount")
