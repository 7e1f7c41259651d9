"""Compliance and concentration questions about trading accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_all
from ledgerline.functions.times import month_id, whole_seconds
from ledgerline.operators.asof import latest_before
from ledgerline.operators.components import connected_components

REVERSAL_MINUTES = 5
# Seconds of a time block. One account's trades of one token in one block are sorted in one task.
BLOCK_SECONDS = 3600
LARGEST_ACCOUNTS = 10


def finite_positive(value: str) -> Column:
    return (F.col(value) > 0) & (F.col(value) < float("inf"))


def succeeded(status: str = "status") -> Column:
    """Whether a transfer went through, however its status is written."""
    return F.lower(trim_all(status)) == "success"


def transfers_in_usd(transfers: DataFrame, trades: DataFrame) -> DataFrame:
    """Every transfer valued at its token's latest filled price at or before its time.

    ``transfers`` and ``trades`` have one row for each id. A transfer before its token's first filled trade, or
    without a token or time, has no price.
    """
    prices = trades.where((F.col("status") == "FILLED") & finite_positive("price_usd"))
    prices = prices.withColumn("price_ts_utc", F.col("event_ts_utc"))
    wanted = transfers.select("transfer_id", "sender_id", "receiver_id", "token_id", "status", "event_ts_utc", "amount")
    valued = latest_before(wanted, prices, by="token_id", time="event_ts_utc", tie="trade_id", values=["price_usd", "price_ts_utc"])
    return valued.withColumn("amount_usd", F.col("amount") * F.col("price_usd"))


def reversed_trades(trades: DataFrame, minutes: int = REVERSAL_MINUTES, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Accounts that bought and sold the same token within ``minutes`` of each other, both ends included.

    One row for each account and token with such trades: all its filled trades, the reversed ones, and their value.
    ``trades`` has one row for each id. An account's trades are cut into blocks of time, at least ``minutes`` long;
    trades near a block's edge also stand in the block next to it, where they are seen but not counted.
    """
    seconds = minutes * 60
    if block_seconds < seconds:
        raise ValueError("a time block must not be shorter than the time searched")
    usable = (F.col("status") == "FILLED") & F.col("side").isin("BUY", "SELL") & F.col("user_id").isNotNull()
    usable &= F.col("token_id").isNotNull() & F.col("event_ts_utc").isNotNull()
    filled = trades.where(usable).select("user_id", "token_id", "side", "event_ts_utc", "trade_value_usd")
    at = whole_seconds(F.col("event_ts_utc"))
    own = F.floor(at / F.lit(block_seconds))
    # One second more than needed, as fractions were dropped.
    blocks = F.array_distinct(F.array(own, F.floor((at - seconds - 1) / F.lit(block_seconds)), F.floor((at + seconds + 1) / F.lit(block_seconds))))
    placed = filled.withColumn("own", own).withColumn("block", F.explode(blocks))

    key = ["user_id", "token_id", "block"]
    time, side = F.col("event_ts_utc"), F.col("side")
    other = {"BUY": "SELL", "SELL": "BUY"}
    # Running extremes in both directions; rows of the same time see each other.
    before = Window.partitionBy(*key).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*key).orderBy(time.desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    searched = placed.select("*", *[F.max(F.when(side == s, time)).over(before).alias(f"last_{s}") for s in other])
    searched = searched.select("*", *[F.min(F.when(side == s, time)).over(after).alias(f"next_{s}") for s in other])
    limit = F.expr(f"INTERVAL {seconds} SECONDS")
    near = F.lit(False)
    for mine, theirs in other.items():
        close = (F.col(f"last_{theirs}") + limit >= time) | (F.col(f"next_{theirs}") <= time + limit)
        near |= (side == mine) & F.coalesce(close, F.lit(False))
    near = F.coalesce(near, F.lit(False))
    counted = searched.where("block = own").groupBy("user_id", "token_id").agg(
        F.count("*").alias("filled_trades"),
        F.count_if(near).alias("reversed_trades"),
        F.sum(F.when(near, F.col("trade_value_usd"))).alias("reversed_volume_usd"),
    )
    return counted.where("reversed_trades > 0")


def linked_accounts(transfers: DataFrame) -> DataFrame:
    """Groups of accounts that chains of successful transfers join, named by their smallest account.

    Accounts without a successful transfer to or from another one have no row.
    """
    links = transfers.where(succeeded()).select("sender_id", "receiver_id")
    groups = connected_components(links).toDF("user_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "group_size")


POSITION = ["bought", "sold", "received", "sent"]
# A position this small a part of what was moved is a rounding error.
NEGLIGIBLE = 1e-9
NET_QUANTITY = "bought - sold + received - sent"


def movements(trades: DataFrame, transfers: DataFrame) -> DataFrame:
    """What accounts bought, sold, received and sent: (user_id, token_id, event_ts_utc, kind, units).

    Filled trades and successful transfers between different accounts count, with a finite quantity above 0.
    """
    traded = trades.where((F.col("status") == "FILLED") & F.col("side").isin("BUY", "SELL") & finite_positive("quantity"))
    kind = F.when(F.col("side") == "BUY", "bought").otherwise("sold")
    traded = traded.select("user_id", "token_id", "event_ts_utc", kind.alias("kind"), F.col("quantity").alias("units"))
    oneself = F.coalesce(F.col("sender_id") == F.col("receiver_id"), F.lit(False))
    sent = transfers.where(succeeded() & ~oneself & finite_positive("amount"))
    ends = F.explode(F.array(F.struct(F.col("sender_id").alias("user_id"), F.lit("sent").alias("kind")), F.struct(F.col("receiver_id").alias("user_id"), F.lit("received").alias("kind"))))
    moved = sent.select("token_id", "event_ts_utc", F.col("amount").alias("units"), ends.alias("end")).select("end.user_id", "token_id", "event_ts_utc", "end.kind", "units")
    return traded.unionByName(moved).where("user_id is not null and token_id is not null")


def units_of_each_kind() -> list[Column]:
    return [F.sum(F.when(F.col("kind") == k, F.col("units")).otherwise(0.0)).alias(k) for k in POSITION]


def account_positions(trades: DataFrame, transfers: DataFrame) -> DataFrame:
    """What each account bought, sold, received and sent of each token, and what that leaves it with.

    ``trades`` and ``transfers`` have one row for each id; see :func:`movements` for those that count.
    """
    return movements(trades, transfers).groupBy("user_id", "token_id").agg(*units_of_each_kind()).withColumn("net_quantity", F.expr(NET_QUANTITY))


def account_concentration(trades: DataFrame, largest: int = LARGEST_ACCOUNTS) -> DataFrame:
    """How much of each month's USD volume the largest accounts have, and the Herfindahl index of all.

    Trades without an account count in the total only. Months whose total is 0 have no row.
    """
    valued = trades.where("trade_value_usd is not null and event_ts_utc is not null")
    volumes = valued.groupBy(month_id(F.to_date("event_ts_utc")).alias("month_id"), "user_id").agg(F.sum("trade_value_usd").alias("volume"))
    named = F.col("user_id").isNotNull()
    totals = volumes.groupBy("month_id").agg(
        F.count_if(named).alias("accounts"),
        F.sum("volume").alias("total_volume_usd"),
        F.sum(F.when(named, F.col("volume") * F.col("volume"))).alias("squares"),
    )
    # Spark keeps only each task's largest accounts of a month before it brings them together.
    rank = F.row_number().over(Window.partitionBy("month_id").orderBy(F.desc("volume"), "user_id"))
    top = volumes.where(named).withColumn("place", rank).where(F.col("place") <= largest)
    top = top.groupBy("month_id").agg(F.min_by("user_id", "place").alias("top_user_id"), F.min_by("volume", "place").alias("first"), F.sum("volume").alias("together"))
    total = F.col("total_volume_usd")
    return totals.where(total != 0).join(top, "month_id", "left").select(
        "month_id",
        "accounts",
        "total_volume_usd",
        "top_user_id",
        (F.col("first") / total).alias("top_share"),
        (F.col("together") / total).alias(f"top{largest}_share"),
        (F.col("squares") / total / total).alias("hhi"),
    )


def price_bars(trades: DataFrame) -> DataFrame:
    """Hourly price bars of each token from filled trades; hours without one have no row.

    The first and last trades of an hour give its open and close; of trades at the same time, the smallest and the
    greatest id. ``trades`` has one row for each id. Every column is an aggregate that Spark combines before it
    shuffles, so a token's busiest hour is no larger a task than any other.
    """
    good = (F.col("status") == "FILLED") & finite_positive("price_usd") & finite_positive("quantity")
    filled = trades.where(good & F.col("token_id").isNotNull() & F.col("event_ts_utc").isNotNull())
    time = F.col("event_ts_utc")
    hour = F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))
    place = F.struct("event_ts_utc", "trade_id")
    return filled.groupBy("token_id", hour.alias("hour_start_utc")).agg(
        F.min_by("price_usd", place).alias("open_usd"),
        F.max("price_usd").alias("high_usd"),
        F.min("price_usd").alias("low_usd"),
        F.max_by("price_usd", place).alias("close_usd"),
        (F.sum("trade_value_usd") / F.sum("quantity")).alias("vwap_usd"),
        F.sum("quantity").alias("quantity"),
        F.sum("trade_value_usd").alias("volume_usd"),
        F.count("*").alias("trades"),
    )
