"""First activity, cohorts, retention and the cross-product funnel.

Trades and sent transfers are one activity stream. Retention and the funnel first reduce that stream to
one row per user, combined before the shuffle, so a user who owns a large share of all events costs a
few entries per day, not one huge join partition. Both can be computed from the same reduced rows.
"""

from __future__ import annotations

import datetime as dt
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import run_time, timestamp_literal

ANCHORS = ("p2p_then_trade", "first_activity")


def user_activity(trades: DataFrame, p2p: DataFrame) -> DataFrame:
    """Trades (by ``user_id``) and sent transfers (by ``sender_id``) as one stream of events."""
    return trades.select(
        "user_id", "event_ts_utc", "token_id", F.lit("trade").alias("activity")
    ).unionByName(
        p2p.select(
            F.col("sender_id").alias("user_id"), "event_ts_utc", "token_id", F.lit("p2p").alias("activity")
        )
    )


def _with_category(events: DataFrame, tokens: DataFrame) -> DataFrame:
    dims = tokens.select("token_id", F.col("category").alias("__category"))
    return events.join(dims, on="token_id", how="left").withColumn(
        "token_category", F.coalesce(F.col("__category"), F.lit("unknown"))
    )


def activity_events(trades: DataFrame, p2p: DataFrame, tokens: DataFrame) -> DataFrame:
    """Every trade and sent transfer with its product and token category.

    A token missing from ``tokens`` or with a NULL category is ``unknown``; a token listed twice
    repeats its events once per listing. The token table is broadcast after a size check.
    """
    return _with_category(user_activity(trades, p2p), tokens).select(
        "user_id",
        "event_ts_utc",
        F.to_date("event_ts_utc").alias("event_date"),
        "token_category",
        "activity",
    )


def daily_activity(events: DataFrame, *extra: str) -> DataFrame:
    """One row per user, UTC day, product and ``extra`` columns, with the day's first event time.

    The NULL day keeps users whose event times are all NULL.
    """
    return events.groupBy(
        "user_id", F.to_date("event_ts_utc").alias("event_date"), "activity", *extra
    ).agg(F.min("event_ts_utc").alias("first_ts"))


def first_activity(trades: DataFrame, p2p: DataFrame) -> DataFrame:
    """Each active user's first transfer sent and first trade, any status; NULL when none.

    One row per distinct user id in either stream, a NULL id included as one group.
    """
    return user_activity(trades, p2p).groupBy("user_id").agg(
        F.min(F.when(F.col("activity") == "p2p", F.col("event_ts_utc"))).alias("first_p2p_ts"),
        F.min(F.when(F.col("activity") == "trade", F.col("event_ts_utc"))).alias("first_trade_ts"),
    )


def _p2p_first() -> Column:
    p2p, trade = F.col("first_p2p_ts"), F.col("first_trade_ts")
    return p2p.isNotNull() & (trade.isNull() | (p2p < trade))


def _cohort_date(anchor: str) -> Column:
    p2p, trade = F.col("first_p2p_ts"), F.col("first_trade_ts")
    if anchor == "p2p_then_trade":
        return F.to_date(F.coalesce(p2p, trade))
    if anchor == "first_activity":
        return F.to_date(F.least(p2p, trade))
    raise ValueError(f"unknown anchor {anchor!r}; expected one of {ANCHORS}")


def retention_cohorts(first: DataFrame, users: DataFrame) -> DataFrame:
    """Cohort of each registered user with at least one dated activity.

    ``p2p_first`` when the first transfer is strictly earlier than the first trade (or there is
    no trade), else ``trade_first``; dated by the earlier of the two. One row per users row.
    """
    dated = first.filter(F.col("first_p2p_ts").isNotNull() | F.col("first_trade_ts").isNotNull())
    return users.select("user_id", "region").join(dated, on="user_id", how="inner").select(
        "user_id",
        F.when(_p2p_first(), F.lit("p2p_first")).otherwise(F.lit("trade_first")).alias("cohort_type"),
        _cohort_date("first_activity").alias("cohort_date"),
        "region",
    )


def funnel_cohorts(first: DataFrame, users: DataFrame, anchor: str = "p2p_then_trade") -> DataFrame:
    """Funnel cohort of each registered active user; users listed twice give two rows.

    With the default anchor a cohort is dated by the first transfer whenever there is one, even
    when a trade came earlier; ``anchor="first_activity"`` dates it by the earliest activity.
    Users without any dated activity are ``unknown`` with a NULL date.
    """
    cohort_type = (
        F.when(_p2p_first(), F.lit("p2p_first"))
        .when(F.col("first_trade_ts").isNotNull(), F.lit("trade_first"))
        .otherwise(F.lit("unknown"))
    )
    return users.select("user_id", "region").join(first, on="user_id", how="inner").select(
        "user_id",
        cohort_type.alias("cohort_type"),
        _cohort_date(anchor).alias("cohort_date"),
        "region",
    )


def active_users(trades: DataFrame, p2p: DataFrame, users: DataFrame, tokens: DataFrame | None = None) -> DataFrame:
    """One row for each active user and region that ``users`` lists, with what retention and the funnel need.

    ``listed`` counts the user's rows there. ``active`` has each distinct combination of day, product and token
    category (``unknown`` without ``tokens``) once, and whether the event came exactly at midnight. Events are combined by user before and after a
    single shuffle, so a user brings at most a few entries for each day.
    """
    ts = F.col("event_ts_utc")
    day = F.to_date(ts)
    entry = F.struct(day.alias("day"), (F.col("activity") == "trade").alias("trade"), (ts == day.cast("timestamp_ntz")).alias("midnight"), "token_category")
    events = user_activity(trades, p2p)
    events = events.withColumn("token_category", F.lit("unknown")) if tokens is None else _with_category(events, tokens)
    found = events.groupBy("user_id").agg(
        F.min(F.when(F.col("activity") == "p2p", ts)).alias("first_p2p_ts"),
        F.min(F.when(F.col("activity") == "trade", ts)).alias("first_trade_ts"),
        F.collect_set(F.when(ts.isNotNull(), entry)).alias("active"),
    )
    return found.join(users.groupBy("user_id", "region").agg(F.count("*").alias("listed")), "user_id")


def retention_of_users(active: DataFrame, loaded_at: dt.datetime | None = None, approx_rsd: float | None = None) -> DataFrame:
    """:func:`user_retention` from the rows of :func:`active_users`."""
    cohorts = active.select(
        "user_id",
        _cohort_date("first_activity").alias("cohort_date"),
        F.when(_p2p_first(), F.lit("p2p_first")).otherwise(F.lit("trade_first")).alias("cohort_type"),
        "region",
        "active",
    )
    # As text, since Spark finds repeated structs in an array by comparing each with each.
    period = lambda x: F.concat(F.datediff(x["day"], F.col("cohort_date")).cast("string"), F.lit(" "), x["token_category"])
    periods = cohorts.select("*", F.explode(F.array_distinct(F.transform("active", period))).alias("period")).drop("active")
    users_active = (
        # Each user has one row in a group.
        F.count("*")
        if approx_rsd is None
        # A sketch of few users is small; hashing first lets an empty id count too.
        else F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("user_id"), ceil(2 * log2(1.04 / approx_rsd))))
    )
    return (
        periods.groupBy("cohort_date", "cohort_type", "region", "period")
        .agg(users_active.alias("users_active_in_period"))
        .select(
            "cohort_date",
            "cohort_type",
            "region",
            F.expr("substring(period, locate(' ', period) + 1)").alias("token_category"),
            F.substring_index("period", " ", 1).cast("long").alias("period_offset"),
            "users_active_in_period",
            timestamp_literal(loaded_at or run_time()).alias("loaded_at"),
        )
    )


def user_retention(
    trades: DataFrame,
    p2p: DataFrame,
    users: DataFrame,
    tokens: DataFrame,
    loaded_at: dt.datetime | None = None,
    approx_rsd: float | None = None,
) -> DataFrame:
    """Distinct active users per cohort date, cohort type, region, token category and day offset.

    Counts are exact unless ``approx_rsd`` asks for HyperLogLog estimates with that relative standard deviation.
    """
    return retention_of_users(active_users(trades, p2p, users, tokens), loaded_at, approx_rsd)


def funnel_of_users(
    active: DataFrame,
    p2p_days: int = 7,
    trade_days: int = 30,
    anchor: str = "p2p_then_trade",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """:func:`cross_product_funnel` from the rows of :func:`active_users`."""
    cohort_type = (
        F.when(_p2p_first(), F.lit("p2p_first"))
        .when(F.col("first_trade_ts").isNotNull(), F.lit("trade_first"))
        .otherwise(F.lit("unknown"))
    )
    date = F.col("cohort_date")

    def hit(trade: bool, days: int) -> Column:
        within = lambda x: (x["day"] < F.date_add(date, days)) | ((x["day"] == F.date_add(date, days)) & x["midnight"])
        found = F.exists("active", lambda x: (x["trade"] == F.lit(trade)) & (x["day"] >= date) & within(x))
        return F.when(found, F.col("listed")).otherwise(0)

    rows = active.withColumn("cohort_date", _cohort_date(anchor)).select(
        "cohort_date",
        cohort_type.alias("cohort_type"),
        "region",
        hit(False, p2p_days).alias("p2p_hits"),
        hit(True, trade_days).alias("trade_hits"),
        F.datediff(F.to_date("first_trade_ts"), date).alias("days_to_trade"),
        "listed",
    )
    return (
        rows.groupBy("cohort_date", "cohort_type", "region")
        .agg(
            F.count("*").alias("cohort_size"),
            F.sum("p2p_hits").alias("did_p2p_7d"),
            F.sum("trade_hits").alias("did_trade_30d"),
            F.try_divide(F.sum(F.col("days_to_trade") * F.col("listed")), F.sum(F.when(F.col("days_to_trade").isNotNull(), F.col("listed")))).alias("avg_days_to_trade"),
        )
        .withColumn("loaded_at_utc", timestamp_literal(loaded_at or run_time()))
    )


def cross_product_funnel(
    trades: DataFrame,
    p2p: DataFrame,
    users: DataFrame,
    p2p_days: int = 7,
    trade_days: int = 30,
    anchor: str = "p2p_then_trade",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Cohort size, P2P and trade adoption within a window, and mean days to first trade.

    Windows run from UTC midnight of the cohort date to exactly ``p2p_days`` / ``trade_days``
    later, both ends included. Each row of ``users`` adds 0 or 1; ``avg_days_to_trade`` averages
    first-trade date minus cohort date, with no cap.
    """
    return funnel_of_users(active_users(trades, p2p, users), p2p_days, trade_days, anchor, loaded_at)


def funnel_conversion_by_region(funnel: DataFrame) -> DataFrame:
    """Funnel adoption per region and cohort type across all cohort dates.

    Sums the per-cohort counts of ``cross_product_funnel`` so each rate is weighted by cohort
    size: ``p2p_7d_rate`` is adopting users over cohort users, not a mean of daily rates. The input
    is already one row per (cohort date, type, region), so this second aggregation is small and
    its partial sums combine map-side.
    """
    totals = funnel.groupBy("region", "cohort_type").agg(
        F.count_distinct("cohort_date").alias("cohort_dates"),
        F.sum("cohort_size").cast("long").alias("cohort_users"),
        F.sum("did_p2p_7d").cast("long").alias("did_p2p_7d"),
        F.sum("did_trade_30d").cast("long").alias("did_trade_30d"),
    )
    return totals.withColumn("p2p_7d_rate", F.col("did_p2p_7d") / F.col("cohort_users")).withColumn(
        "trade_30d_rate", F.col("did_trade_30d") / F.col("cohort_users")
    )


def retention_rates(retention: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Retention counts divided by the size of their cohort (distinct users per cohort date,
    type and region). Cohort keys match NULL-safely, so a NULL region is its own cohort. The
    cohort sizes are one row per cohort and are joined on the three keys.
    """
    sizes = cohorts.groupBy("cohort_date", "cohort_type", "region").agg(
        F.count_distinct("user_id").alias("cohort_size")
    )
    s = sizes.alias("__s")
    r = retention.alias("__r")
    cond = [F.col(f"__r.{k}").eqNullSafe(F.col(f"__s.{k}")) for k in ("cohort_date", "cohort_type", "region")]
    return r.join(s, on=cond, how="inner").select(
        *[F.col(f"__r.{c}").alias(c) for c in ("cohort_date", "cohort_type", "region", "token_category", "period_offset")],
        F.col("__r.users_active_in_period").alias("users_active_in_period"),
        F.col("__s.cohort_size").alias("cohort_size"),
        (F.col("__r.users_active_in_period") / F.col("__s.cohort_size")).alias("retention_rate"),
    )


def daily_active_users(trades: DataFrame, p2p: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per UTC day over trades and sent transfers.

    HyperLogLog++ sketches are combined per day, so memory per day is fixed however many users
    are active.
    """
    return (
        user_activity(trades, p2p)
        .filter(F.col("event_ts_utc").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.to_date("event_ts_utc").alias("activity_date"))
        .agg(F.approx_count_distinct("user_id", rsd=rsd).alias("active_users"))
    )
