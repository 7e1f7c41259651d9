"""Jobs about accounts and markets: compliance screens, concentration, prices, growth and churn.

Like the other jobs they take ``(spark, location)`` and read the raw landing tables there.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import accounts, cohorts, gains, growth, holdings, quality, recommendations, screening
from ledgerline.operators.facts import latest_trades, latest_transfers
from ledgerline.plans.project import Project

# Churn is told for the last 30 days of the landing tables' activity.
CHURN_FROM = dt.datetime(2025, 6, 1)
# Tokens are recommended for the same month.
RECOMMENDED_AT = CHURN_FROM
# The landing tables' last day ends here.
SCREENED_AT = dt.datetime(2025, 7, 1)
LAST_DAY = dt.date(2025, 6, 30)
# The account under investigation.
TRACED_ACCOUNT = "U0000000101"


def p2p_transfers_usd(spark: SparkSession, location: str) -> DataFrame:
    """Every transfer in USD, at its token's latest traded price at that moment."""
    p = Project(spark, location)
    return accounts.transfers_in_usd(latest_transfers(p.p2p()), latest_trades(p.trades()))


def reversed_trades(spark: SparkSession, location: str) -> DataFrame:
    """Accounts that buy and sell the same token within five minutes, a first sign of wash trading."""
    return accounts.reversed_trades(latest_trades(Project(spark, location).trades()))


def linked_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Groups of accounts linked by chains of successful transfers."""
    return accounts.linked_accounts(latest_transfers(Project(spark, location).p2p()))


def account_positions(spark: SparkSession, location: str) -> DataFrame:
    """Each account's net holding of each token from filled trades and successful transfers."""
    p = Project(spark, location)
    return accounts.account_positions(latest_trades(p.trades()), latest_transfers(p.p2p()))


def account_concentration_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Each month's leading account, the share of the ten largest and the Herfindahl index over accounts."""
    return accounts.account_concentration(Project(spark, location).trades())


def token_price_bars_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Hourly price bars of each token."""
    return accounts.price_bars(latest_trades(Project(spark, location).trades()))


def user_growth_monthly(spark: SparkSession, location: str) -> DataFrame:
    """How many users of each month are new, retained or back after a break, and how many were lost."""
    p = Project(spark, location)
    return growth.user_growth(p.trades(), p.p2p())


def active_users_rolling(spark: SparkSession, location: str) -> DataFrame:
    """Daily, weekly and monthly active users for every date."""
    p = Project(spark, location)
    return growth.rolling_active_users(p.trades(), p.p2p())


def signup_activation(spark: SparkSession, location: str) -> DataFrame:
    """How soon new users become active, by signup month and region."""
    p = Project(spark, location)
    return growth.signup_activation(cohorts.first_activity(p.trades(), p.p2p()), p.users())


def p2p_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Daily counts of repeated transfer ids and of transfers that did not succeed."""
    return quality.transfer_quality_report(Project(spark, location).p2p())


def churn_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every user's probability of being inactive in June 2025, learnt from four fifths of them."""
    p = Project(spark, location)
    return growth.churn_scores(p.trades(), p.p2p(), CHURN_FROM)


def unregistered_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Accounts that trade or transfer without being registered, and which of them are misspelt ids."""
    p = Project(spark, location)
    return screening.unregistered_accounts(latest_trades(p.trades()), latest_transfers(p.p2p()), p.raw("raw_users"))


def traced_funds(spark: SparkSession, location: str) -> DataFrame:
    """Every account that funds from the account under investigation can have reached, how soon and over how many hops."""
    return screening.traced_funds(latest_transfers(Project(spark, location).p2p()), TRACED_ACCOUNT)


def account_screening_report(spark: SparkSession, location: str) -> DataFrame:
    """Which accounts failed which compliance check, and how often. Raw text is read once and its rows stored."""
    p = Project(spark, location)
    trades, transfers = p.write(p.trades(), "screened_trades"), p.write(p.p2p(), "screened_transfers")
    return screening.screening_report(trades, transfers, p.raw("raw_users"), SCREENED_AT)


def realized_gains_yearly(spark: SparkSession, location: str) -> DataFrame:
    """What each account earned or lost each year on the tokens it sold, first in, first out."""
    return gains.realized_gains(latest_trades(Project(spark, location).trades()))


def token_holders_monthly(spark: SparkSession, location: str) -> DataFrame:
    """At each month's end, how many accounts hold a token and how much of it the largest holders own."""
    p = Project(spark, location)
    return holdings.monthly_holders(latest_trades(p.trades()), latest_transfers(p.p2p()))


def account_value_at_risk(spark: SparkSession, location: str) -> DataFrame:
    """What each account's tokens are worth, and the daily loss it exceeds on only one day in a hundred."""
    p = Project(spark, location)
    return holdings.value_at_risk(latest_trades(p.trades()), latest_transfers(p.p2p()), LAST_DAY)


def token_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Five tokens that each user may take up in June 2025.

    The log tells how many users were offered one that they took up, and how many the most popular tokens would reach.
    """
    p = Project(spark, location)
    trades = p.write(latest_trades(p.trades()).select("user_id", "token_id", "status", "event_ts_utc"), "traded_tokens")
    offered = p.write(recommendations.recommend_tokens(trades, RECOMMENDED_AT), "token_recommendations")
    popular = recommendations.recommend_tokens(trades, RECOMMENDED_AT, personal=False)
    for name, offer in {"recommended": offered, "most popular": popular}.items():
        judged, hit = recommendations.hit_share(offer, trades, RECOMMENDED_AT, SCREENED_AT).first()
        logging.getLogger(__name__).info("%s tokens: %d of %d users took one up", name, hit, judged)
    return offered
