"""Yearly gains of accounts that sell tokens, matched with their purchases first in, first out.

All units that an account bought of a token stand in one line, in the order bought, and sales take them from the
front. Two positions in that line, before and after a year's sales, therefore tell which purchases the year used up;
no sale has to be matched with single purchases.

A sale can take no more than was bought before it. With B units bought and S sold so far, the units that found no
purchase are the highest S - B so far, or none if that is below 0; S less those is the position in the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import whole_seconds
from ledgerline.operators.accounts import BLOCK_SECONDS, finite_positive

_KEY = ["user_id", "token_id"]


def _placed(trades: DataFrame, block_seconds: int) -> DataFrame:
    """Trades with the units of the same account and token bought, sold and unmatched up to each, itself included.

    Running values are worked out within blocks of time, then over the blocks, so that no task sorts all trades of a
    busy account.
    """
    usable = (F.col("status") == "FILLED") & F.col("side").isin("BUY", "SELL") & finite_positive("price_usd") & finite_positive("quantity")
    usable &= F.col("user_id").isNotNull() & F.col("token_id").isNotNull() & F.col("event_ts_utc").isNotNull()
    units = lambda side: F.when(F.col("side") == side, F.col("quantity")).otherwise(0.0)
    block = F.floor(whole_seconds(F.col("event_ts_utc")) / F.lit(block_seconds))
    moves = trades.where(usable).select(*_KEY, "event_ts_utc", "trade_id", "price_usd", units("BUY").alias("buys"), units("SELL").alias("sells"), block.alias("block"))

    order = Window.partitionBy(*_KEY, "block").orderBy("event_ts_utc", "trade_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = moves.withColumns({"bought": F.sum("buys").over(so_far), "sold": F.sum("sells").over(so_far)})
    moves = moves.withColumn("short", F.max(F.col("sold") - F.col("bought")).over(so_far))
    moves = moves.withColumn("short_before", F.lag("short").over(order))

    earlier = Window.partitionBy(*_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = moves.groupBy(*_KEY, "block").agg(F.sum("buys").alias("buys"), F.sum("sells").alias("sells"), F.max("short").alias("short"))
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    blocks = blocks.select(*_KEY, "block", "short", before("buys").alias("bought_before"), before("sells").alias("sold_before"))
    owed = F.col("sold_before") - F.col("bought_before")
    blocks = blocks.withColumn("unmatched_before", F.greatest(F.lit(0.0), F.max(owed + F.col("short")).over(earlier))).drop("short")
    return moves.join(blocks, [*_KEY, "block"]).select(
        *_KEY,
        F.year("event_ts_utc").cast("long").alias("year"),
        "price_usd",
        "buys",
        "sells",
        (F.col("bought_before") + F.col("bought")).alias("bought"),
        (F.col("sold_before") + F.col("sold")).alias("sold"),
        F.greatest("unmatched_before", owed + F.col("short")).alias("unmatched"),
        F.greatest("unmatched_before", owed + F.col("short_before")).alias("unmatched_before"),
    )


def realized_gains(trades: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row for each account, token and UTC year with a sale: units sold, proceeds, cost and gain.

    Units sold beyond those bought before are ``unmatched_quantity``; they have neither proceeds nor cost, and later
    purchases don't make up for them. ``trades`` has one row for each id; only filled ones with a price and a quantity
    count.
    """
    placed = _placed(trades, block_seconds)
    matched = F.col("sells") - F.col("unmatched") + F.col("unmatched_before")
    position = F.col("sold") - F.col("unmatched")
    years = placed.where("sells > 0").groupBy(*_KEY, "year").agg(
        F.sum("sells").alias("sold_quantity"),
        F.sum(F.col("unmatched") - F.col("unmatched_before")).alias("unmatched_quantity"),
        F.sum(matched * F.col("price_usd")).alias("proceeds_usd"),
        F.min(position - matched).alias("start"),
        F.max(position).alias("end"),
    )
    bought = placed.where("buys > 0").select(*_KEY, F.col("price_usd").alias("paid"), (F.col("bought") - F.col("buys")).alias("first"), F.col("bought").alias("last"))
    used = years.select(*_KEY, "year", "start", "end").join(bought, _KEY).where("first < end and last > start")
    units = F.least("last", "end") - F.greatest("first", "start")
    costs = used.groupBy(*_KEY, "year").agg(F.sum(units * F.col("paid")).alias("cost_usd"))
    whole = years.join(costs, [*_KEY, "year"], "left").withColumn("cost_usd", F.coalesce("cost_usd", F.lit(0.0)))
    return whole.select(*_KEY, "year", "sold_quantity", "unmatched_quantity", "proceeds_usd", "cost_usd", (F.col("proceeds_usd") - F.col("cost_usd")).alias("gain_usd"))
