"""Who holds a token at each month's end, and what accounts could lose on their holdings in a day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.accounts import LARGEST_ACCOUNTS, NEGLIGIBLE, NET_QUANTITY, POSITION, account_positions, finite_positive, movements, units_of_each_kind

RISK_DAYS = 250
# Of so many days, this loss, counted from the largest, is exceeded on one in a hundred.
RISK_PLACE = 3
# Accounts whose daily losses are held in memory together.
ACCOUNTS_AT_ONCE = 100
RISKS = "user_id string, value_usd double, largest_token_share double, var_99_usd double"
RISKS_ARROW = pa.schema([("user_id", pa.string()), ("value_usd", pa.float64()), ("largest_token_share", pa.float64()), ("var_99_usd", pa.float64())])


def monthly_holders(trades: DataFrame, transfers: DataFrame, largest: int = LARGEST_ACCOUNTS) -> DataFrame:
    """For each month and token: its holders, what they hold, and the shares of the largest.

    A holding lasts until its account moves the token again, or to the last month in which any token moved. ``trades``
    and ``transfers`` have one row for each id; those without a time don't count.
    """
    month = (F.year("event_ts_utc") * 12 + F.month("event_ts_utc") - 1).alias("month")
    moved = movements(trades, transfers).where("event_ts_utc is not null")
    monthly = moved.groupBy("user_id", "token_id", month).agg(*units_of_each_kind())
    last = moved.agg(F.max(month)).scalar()
    own = Window.partitionBy("user_id", "token_id").orderBy("month")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = F.coalesce(F.lead("month").over(own) - 1, last)
    held = monthly.select("user_id", "token_id", "month", ends.alias("until"), *[F.sum(k).over(so_far).alias(k) for k in POSITION])
    held = held.withColumn("held", F.expr(NET_QUANTITY)).where(F.col("held") > NEGLIGIBLE * F.greatest(*POSITION))
    held = held.select("user_id", "token_id", "held", F.explode(F.sequence("month", "until")).alias("month"))

    key = ["month", "token_id"]
    totals = held.groupBy(*key).agg(F.count("*").alias("holders"), F.sum("held").alias("held_quantity"), F.sum(F.col("held") * F.col("held")).alias("squares"))
    # Spark keeps only each task's largest holders before it brings them together.
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("held"), "user_id"))
    top = held.withColumn("place", place).where(F.col("place") <= largest).groupBy(*key)
    top = top.agg(F.min_by("user_id", "place").alias("top_user_id"), F.max("held").alias("first"), F.sum("held").alias("together"))
    total = F.col("held_quantity")
    return totals.join(top, key).select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month_id"),
        "token_id",
        "holders",
        "held_quantity",
        "top_user_id",
        (F.col("first") / total).alias("top_share"),
        (F.col("together") / total).alias(f"top{largest}_share"),
        (F.col("squares") / total / total).alias("hhi"),
    )


def daily_prices(trades: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(token_id, date, price): each token's latest filled price at the end of every day from ``first`` to ``last``.

    Days before a token's first trade have no row.
    """
    filled = trades.where((F.col("status") == "FILLED") & finite_positive("price_usd") & F.col("token_id").isNotNull())
    day = F.to_date("event_ts_utc")
    closes = filled.where(day <= F.lit(last)).groupBy("token_id", day.alias("day")).agg(F.max_by("price_usd", F.struct("event_ts_utc", "trade_id")).alias("price"))
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("token_id").orderBy("day")), 1), F.lit(last))
    lasting = closes.withColumn("until", until).where(F.col("until") >= F.lit(first))
    return lasting.select("token_id", F.explode(F.sequence(F.greatest("day", F.lit(first)), "until")).alias("date"), "price")


def value_at_risk(trades: DataFrame, transfers: DataFrame, last: dt.date, days: int = RISK_DAYS, place: int = RISK_PLACE) -> DataFrame:
    """What each account's holdings are worth on ``last``, the largest one's share, and a loss rarely exceeded in a day.

    That loss is the ``place``-th largest if the last ``days`` days' price changes came again, or 0 if it is a gain.
    Tokens never traded up to ``last`` are left out. ``trades`` and ``transfers`` have one row for each id.

    Only an account's holdings are shuffled. The price history has ``days`` numbers for each token; every task gets it
    whole and adds up the losses of its own accounts, so no row for an account and day is ever stored.
    """
    first = last - dt.timedelta(days)
    before = F.lag("price").over(Window.partitionBy("token_id").orderBy("date"))
    changes = daily_prices(trades, first, last).withColumn("lost", 1 - F.col("price") / before)
    lost = F.collect_list(F.when(F.col("lost") != 0, F.struct(F.datediff("date", F.lit(first)).alias("day"), "lost")))
    tokens = changes.groupBy("token_id").agg(F.max_by("price", "date").alias("price"), lost.alias("changes")).collect()
    prices = {t["token_id"]: t["price"] for t in tokens}
    # What one unit of each token lost on each day.
    losses = np.zeros((len(tokens), max(days, place)))
    for row, token in zip(losses, tokens):
        for day, share in token["changes"]:
            row[day - 1] = share * token["price"]
    known = trades.sparkSession.sparkContext.broadcast((pa.array(list(prices), pa.string()), np.array(list(prices.values()), dtype=float), losses))

    def assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, price, lost = known.value
        for batch in batches:
            for start in range(0, len(batch), ACCOUNTS_AT_ONCE):
                yield _risks(batch.slice(start, ACCOUNTS_AT_ONCE), names, price, lost, place)

    positions = account_positions(trades, transfers).where(F.col("net_quantity") > NEGLIGIBLE * F.greatest(*POSITION))
    held = positions.groupBy("user_id").agg(F.collect_list(F.struct("token_id", "net_quantity")).alias("held"))
    return held.select("user_id", "held.token_id", "held.net_quantity").mapInArrow(assess, RISKS)


def _risks(accounts: pa.RecordBatch, names: pa.Array, price: np.ndarray, lost: np.ndarray, place: int) -> pa.RecordBatch:
    """The risks of some accounts, each with lists of its tokens and quantities. Accounts without a priced token are left out."""
    held = accounts.column("token_id")
    token = pc.index_in(held.flatten(), value_set=names)
    priced = token.is_valid().to_numpy(zero_copy_only=False)
    account = pc.list_parent_indices(held).to_numpy()[priced]
    token, units = token.drop_null().to_numpy(), accounts.column("net_quantity").flatten().to_numpy()[priced]
    # An account's holdings stand together.
    account, starts = np.unique(account, return_index=True)
    if not len(account):
        return pa.RecordBatch.from_pylist([], RISKS_ARROW)
    value = units * price[token]
    worth = np.add.reduceat(value, starts)
    losses = np.add.reduceat(units[:, None] * lost[token], starts)
    rare = np.partition(losses, -place, axis=1)[:, -place]
    columns = [accounts.column("user_id").take(pa.array(account)), worth, np.maximum.reduceat(value, starts) / worth, np.maximum(rare, 0.0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=RISKS_ARROW)
