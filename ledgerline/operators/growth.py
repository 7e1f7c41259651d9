"""How the number of active users develops, and which users will stop."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import month_id, timestamp_literal
from ledgerline.operators.cohorts import daily_activity, user_activity

# Counts of active users, and how many dates each looks at.
ROLLING_SPANS = {"dau": 1, "wau": 7, "mau": 30}
CHURN_DAYS = 30
TEST_SHARE = 0.2
# Spans before the cutoff, in days, whose active days and events are features.
SPANS = (3, 7, 14, 30, 60, 120, 240)
# A model is fitted to about so many users, or all if there are fewer.
FITTED_USERS = 1_000_000


def _active_days(trades: DataFrame, transfers: DataFrame) -> DataFrame:
    events = user_activity(trades, transfers).where("user_id is not null and event_ts_utc is not null")
    return daily_activity(events)


def user_growth(trades: DataFrame, transfers: DataFrame) -> DataFrame:
    """Active users of each month: new, retained from the month before, or back after a break; and those lost.

    Trading and sending transfers both count. Every month from the first to the last with activity has a row.
    """
    month = F.trunc("event_date", "month")
    active = _active_days(trades, transfers).select("user_id", month.alias("month")).distinct()
    earlier = F.lag("month").over(Window.partitionBy("user_id").orderBy("month"))
    later = F.lead("month").over(Window.partitionBy("user_id").orderBy("month"))
    next_month = F.add_months("month", 1).alias("next")
    steps = active.select("month", next_month, earlier.alias("earlier"), later.alias("later"))
    retained = F.col("earlier") == F.add_months("month", -1)
    counts = steps.groupBy("month").agg(
        F.count("*").alias("active_users"),
        F.count_if(F.col("earlier").isNull()).alias("new_users"),
        F.count_if(retained).alias("retained_users"),
        F.count_if(F.col("earlier").isNotNull() & ~retained).alias("returning_users"),
        F.count_if(F.col("later").isNull() | (F.col("later") > F.col("next"))).alias("leaving"),
    )
    ends = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    calendar = ends.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    lost = counts.select(next_month.alias("month"), F.col("leaving").alias("lost_users"))
    rows = calendar.join(counts, "month", "left").join(lost, "month", "left").fillna(0)
    return rows.select(month_id(F.col("month")).alias("month_id"), "active_users", "new_users", "retained_users", "returning_users", "lost_users")


def rolling_active_users(trades: DataFrame, transfers: DataFrame, spans: dict[str, int] = ROLLING_SPANS) -> DataFrame:
    """For every date, the users active on it or in the days before it that each span reaches back.

    An active day makes its user count from that day until the span ends or the user's next active day takes over.
    So each active day adds one user on a date and takes one off on another, and running sums over the dates give
    all counts; no day's users are ever compared with another's.
    """
    days = _active_days(trades, transfers).select("user_id", F.col("event_date").alias("date")).distinct()
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    days = days.withColumn("following", following)
    steps = [F.struct(F.col("date").alias("date"), *[F.lit(1).alias(name) for name in spans])]
    for name, span in spans.items():
        end = F.least(F.date_add("date", span), "following")
        steps.append(F.struct(end.alias("date"), *[F.lit(-1 if other == name else 0).alias(other) for other in spans]))
    changes = days.select(F.explode(F.array(*steps)).alias("step")).select("step.*").groupBy("date").agg(*[F.sum(name).alias(name) for name in spans])
    ends = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("date"))
    # One short row for each date.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    counted = calendar.join(changes, "date", "left").select("date", *[F.sum(F.coalesce(name, F.lit(0))).over(running).alias(name) for name in spans])
    return counted.select(F.col("date").alias("activity_date"), *spans, F.try_divide("dau", "mau").alias("stickiness"))


def signup_activation(first: DataFrame, users: DataFrame) -> DataFrame:
    """How soon users of each signup month and region become active, from their first activities.

    A user signed up on the earliest readable date in their rows, and counts once for each region listed.
    """
    written = F.col("signup_date_raw")
    date = F.when(written.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(written, "yyyy-MM-dd"))
    date = F.coalesce(date, F.when(written.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(written, "dd/MM/yyyy")))
    known = users.where("user_id is not null").groupBy("user_id").agg(F.min(date).alias("signup"), F.collect_set(F.struct("region")).alias("regions"))
    days = F.datediff(F.to_date(F.least("first_p2p_ts", "first_trade_ts")), "signup")
    told = known.join(first, "user_id", "left").select(month_id(F.col("signup")).alias("signup_month"), F.explode("regions").alias("in"), days.alias("days"))
    return told.groupBy("signup_month", F.col("in.region").alias("region")).agg(
        F.count("*").alias("users"),
        F.count_if(F.col("days") < 0).alias("active_before_signup"),
        F.count_if(F.col("days").between(0, 7)).alias("active_7d"),
        F.count_if(F.col("days").between(0, 30)).alias("active_30d"),
        F.avg(F.when(F.col("days") >= 0, F.col("days"))).alias("avg_days_to_activity"),
    )


def churn_scores(trades: DataFrame, transfers: DataFrame, cutoff: dt.datetime, days: int = CHURN_DAYS, fitted: int = FITTED_USERS) -> DataFrame:
    """How likely each user active before ``cutoff`` is to do nothing for ``days`` from then on.

    A logistic regression learns this from what four fifths of the users did before and after the cutoff; a hash of
    their ids keeps the others out for testing. It sees how long ago users began and were last active, and on how
    many days and how often in several spans before the cutoff. If all fitted users agree, everyone's score is
    what they all did.
    """
    day = F.lit(cutoff.date())
    end = timestamp_literal(cutoff + dt.timedelta(days=days))
    events = user_activity(trades, transfers).where("user_id is not null and event_ts_utc is not null")
    before = F.col("event_ts_utc") < timestamp_literal(cutoff)
    daily = events.where(F.col("event_ts_utc") < end).groupBy("user_id", F.to_date("event_ts_utc").alias("date"), before.alias("before")).agg(F.count("*").alias("n"))
    ago = F.when(F.col("before"), F.datediff(day, "date")).cast("double")
    users = daily.groupBy("user_id").agg(
        (~F.bool_or(~F.col("before"))).alias("churned"),
        F.log1p(F.min(ago)).alias("last_ago"),
        F.log1p(F.max(ago)).alias("first_ago"),
        *[F.log1p(F.count_if(ago <= span).cast("double")).alias(f"days_{span}") for span in SPANS],
        *[F.log1p(F.sum(F.when(ago <= span, F.col("n")).otherwise(0)).cast("double")).alias(f"events_{span}") for span in SPANS],
    )
    features = ["last_ago", "first_ago", *[f"{kind}_{span}" for kind in ("days", "events") for span in SPANS]]
    chance = F.shiftrightunsigned(F.xxhash64("user_id", F.lit("churn test")), 11) / F.lit(2.0**53)
    users = users.where("last_ago is not null").withColumn("is_test", chance < TEST_SHARE)
    users = VectorAssembler(inputCols=features, outputCol="raw").transform(users).select("user_id", "churned", "is_test", "raw")
    training = users.where("not is_test").withColumn("label", F.col("churned").cast("double"))
    outcomes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(outcomes) < 2:
        return users.select("user_id", "churned", "is_test", F.lit(next(iter(outcomes), 0.5)).alias("churn_score"))
    some = F.shiftrightunsigned(F.xxhash64("user_id", F.lit("churn fit")), 11) / F.lit(2.0**53)
    sample = training.where(some < min(1.0, fitted / sum(outcomes.values())))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(sample)
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(scaler.transform(sample))
    scored = model.transform(scaler.transform(users))
    return scored.select("user_id", "churned", "is_test", vector_to_array("probability")[1].alias("churn_score"))
