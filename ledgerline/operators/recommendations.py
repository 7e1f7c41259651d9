"""Recommend tokens that a user has not traded yet, and measure how often users then take one up.

The least popular of a user's tokens says most about them. Tokens are offered in the order of how many users with the
same least popular token trade them. Those are seldom less popular than that one, so where they run out, the tokens of
users with the same most popular token follow, then the most popular of all. Each user is thus counted twice for each
token they trade, never for pairs of tokens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import timestamp_literal

OFFERED = 5


def _traded(trades: DataFrame) -> DataFrame:
    filled = trades.where((F.col("status") == "FILLED") & F.col("user_id").isNotNull() & F.col("token_id").isNotNull())
    return filled.select("user_id", "token_id", "event_ts_utc")


def recommend_tokens(trades: DataFrame, cutoff: dt.datetime, offered: int = OFFERED, personal: bool = True) -> DataFrame:
    """(user_id, rank, token_id): for each user active before ``cutoff`` the tokens they are likeliest to take up.

    Only trades before the cutoff are used. Users get fewer tokens if others trade no more. Without ``personal`` all
    are offered the most popular tokens. Lists of tokens are no longer than the catalogue of traded tokens.
    """
    known = _traded(trades).where(F.col("event_ts_utc") < timestamp_literal(cutoff)).select("user_id", "token_id").distinct()
    popular = known.groupBy("token_id").agg(F.count("*").alias("users"))
    in_order = lambda *columns: F.transform(F.array_sort(F.collect_list(F.struct(*columns, "token_id"))), lambda t: t["token_id"])
    everyone = popular.agg(in_order((-F.col("users")).alias("a"))).scalar()
    counted = known.join(popular, "token_id")
    popularity = F.struct("users", "token_id")
    ends = {"least": F.min_by("token_id", popularity), "most": F.max_by("token_id", popularity)}
    users = counted.groupBy("user_id").agg(*[token.alias(end) for end, token in ends.items()], F.collect_set("token_id").alias("own"))

    # So many tokens of a list are enough, as at most the user's own and those of earlier lists drop out.
    enough = F.size("own") + offered
    choice = F.slice(everyone, F.lit(1), 4 * enough)
    if personal:
        for end in ends:
            alike = counted.join(users.select("user_id", end), "user_id").groupBy(end, "token_id").agg(F.count("*").alias("n"), F.max("users").alias("users"))
            alike = alike.groupBy(end).agg(in_order((-F.col("n")).alias("a"), (-F.col("users")).alias("b")).alias(f"as_{end}"))
            users = users.join(alike, end)
        choice = F.concat(F.slice("as_least", F.lit(1), enough), F.slice("as_most", F.lit(1), 2 * enough), choice)
    chosen = F.slice(F.array_except(choice, F.col("own")), 1, offered)
    return users.select("user_id", F.posexplode(chosen).alias("place", "token_id")).select("user_id", (F.col("place") + 1).cast("long").alias("rank"), "token_id")


def hit_share(recommended: DataFrame, trades: DataFrame, cutoff: dt.datetime, until: dt.datetime) -> DataFrame:
    """One row: users who took up a new token between ``cutoff`` and ``until`` (``judged``), and those offered one of theirs (``hit``).

    Only tokens that somebody traded before the cutoff count.
    """
    early = F.col("event_ts_utc") < timestamp_literal(cutoff)
    seen = _traded(trades).where(F.col("event_ts_utc") < timestamp_literal(until)).groupBy("user_id", "token_id").agg(F.bool_or(early).alias("known"))
    taken_up = seen.where("not known").join(seen.where("known").select("token_id").distinct(), "token_id", "left_semi")
    taken_up = taken_up.join(seen.where("known").select("user_id").distinct(), "user_id", "left_semi")
    marked = taken_up.join(recommended.select("user_id", "token_id", F.lit(True).alias("offered")), ["user_id", "token_id"], "left")
    users = marked.groupBy("user_id").agg(F.count("offered").alias("hits"))
    return users.agg(F.count("*").alias("judged"), F.count_if(F.col("hits") > 0).alias("hit"))
