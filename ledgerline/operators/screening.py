"""Compliance reviews: accounts nobody registered, the ways money took from one account, and one list of all findings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_code
from ledgerline.operators.accounts import NEGLIGIBLE, POSITION, account_positions, reversed_trades, succeeded
from ledgerline.operators.facts import latest_trades, latest_transfers
from ledgerline.operators.quality import high_transfers, high_values
from ledgerline.sources.store import shared_folder


def unregistered_accounts(trades: DataFrame, transfers: DataFrame, users: DataFrame) -> DataFrame:
    """Accounts that trade or transfer but aren't in ``users``, with the registered id they are probably a misspelling of.

    ``registered_as`` is the one registered id that differs only in case or surrounding white space; it is NULL if
    there is none, or more than one. ``trades`` and ``transfers`` have one row for each id.
    """
    zero = F.lit(0).cast("long")
    traded = trades.groupBy("user_id").agg(F.count("*").alias("trades"), zero.alias("sent"), zero.alias("received"), F.sum("trade_value_usd").alias("volume_usd"))
    end = lambda account, sent: F.struct(F.col(account).alias("user_id"), F.lit(sent).alias("sends"))
    ends = transfers.select(F.explode(F.array(end("sender_id", True), end("receiver_id", False))).alias("end")).select("end.*")
    moved = ends.groupBy("user_id").agg(
        zero.alias("trades"), F.count_if("sends").alias("sent"), F.count_if(~F.col("sends")).alias("received"), F.lit(None).cast("double").alias("volume_usd")
    )
    active = traded.unionByName(moved).where("user_id is not null").groupBy("user_id").agg(*[F.sum(c).alias(c) for c in ("trades", "sent", "received", "volume_usd")])
    registered = users.where("user_id is not null").select("user_id").distinct()
    spelt = registered.groupBy(clean_code("user_id").alias("spelling")).agg(F.count("*").alias("ids"), F.min("user_id").alias("id"))
    spelt = spelt.select("spelling", F.when(F.col("ids") == 1, F.col("id")).alias("registered_as"))
    unknown = active.join(registered, "user_id", "left_anti").withColumn("spelling", clean_code("user_id"))
    return unknown.join(spelt, "spelling", "left").drop("spelling")


def traced_funds(transfers: DataFrame, source: str) -> DataFrame:
    """Every account that money sent by ``source`` can have reached, how early, and over how few transfers.

    Each transfer of a chain is sent by the account that the one before it reached, at a later time. Round k finds
    the earliest arrival over at most k transfers; only accounts that were reached earlier than before send again in
    the next round, so there are as many rounds as the longest chain that still improves an arrival.
    ``transfers`` has one row for each id.
    """
    shared_folder(transfers.sparkSession)  # sets the checkpoint folder where a local session has none
    usable = succeeded() & F.col("sender_id").isNotNull() & (F.col("receiver_id") != source) & F.col("event_ts_utc").isNotNull()
    links = transfers.where(usable).select(F.col("sender_id").alias("sender"), F.col("receiver_id").alias("user_id"), F.col("event_ts_utc").alias("at")).checkpoint()
    arrivals = links.where(F.col("sender") == source).groupBy("user_id").agg(F.min("at").alias("first"))
    reached = arrivals.select("user_id", "first", F.lit(1).cast("long").alias("hops"), F.lit(True).alias("earlier")).checkpoint()
    hops = 1
    while not reached.where("earlier").isEmpty():
        hops += 1
        senders = reached.where("earlier").select(F.col("user_id").alias("sender"), "first")
        arrivals = links.join(senders, "sender").where("at > first").groupBy("user_id").agg(F.min("at").alias("new"))
        reached = reached.drop("earlier").join(arrivals, "user_id", "full").select(
            "user_id",
            F.least("first", "new").alias("first"),
            F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.coalesce(F.col("new") < F.col("first"), F.col("first").isNull()).alias("earlier"),
        )
        reached = reached.checkpoint()
    return reached.select("user_id", F.col("first").alias("first_reached_ts_utc"), "hops")


def screening_report(trades: DataFrame, transfers: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How often each account failed each check: (user_id, check_name, cnt), without zeros.

    ``trades`` and ``transfers`` may hold repeats. The checks for high values count them, as the quality report does;
    the others take the latest row of each id.
    """
    current, sent = latest_trades(trades), latest_transfers(transfers)
    overdrawn = account_positions(current, sent).where(F.col("net_quantity") < -NEGLIGIBLE * F.greatest(*POSITION))
    unknown = unregistered_accounts(current, sent, users).where("registered_as is null")
    findings = {
        "reversed_trades": reversed_trades(current).select("user_id", F.col("reversed_trades").alias("n")),
        "negative_positions": overdrawn.select("user_id", F.lit(1).alias("n")),
        "high_value_trades": high_values(trades, as_of, exact=True).select("user_id", F.lit(1).alias("n")),
        "high_p2p_transfers": high_transfers(transfers, as_of, exact=True).select(F.col("sender_id").alias("user_id"), F.lit(1).alias("n")),
        "unregistered_account": unknown.select("user_id", F.expr("trades + sent + received").alias("n")),
    }
    report = None
    for name, found in findings.items():
        counted = found.where("user_id is not null").groupBy("user_id").agg(F.sum("n").alias("cnt")).select("user_id", F.lit(name).alias("check_name"), "cnt")
        report = counted if report is None else report.unionByName(counted)
    return report
