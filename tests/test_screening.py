"""Tracing of funds against a slow search, and misspelt accounts, on made-up transfers and trades."""

import datetime as dt
import random

from ledgerline.operators.facts import latest_transfers
from ledgerline.operators.screening import traced_funds, unregistered_accounts
from ledgerline.plans import account_jobs
from ledgerline.plans.project import Project

TRANSFER = "transfer_id string, sender_id string, receiver_id string, status string, event_ts_utc timestamp_ntz"
DAY = dt.datetime(2024, 5, 1)


def slow_trace(links, source):
    """First arrival and fewest links of every account, from all that can be reached with one link more each time."""
    arrivals, hops, reached = {}, {}, {source: dt.datetime.min}
    for count in range(1, len(links) + 1):
        further = dict(reached)
        for sender, receiver, at in links:
            if sender in reached and at > reached[sender] and receiver != source and at < further.get(receiver, dt.datetime.max):
                further[receiver] = arrivals[receiver] = at
                hops.setdefault(receiver, count)
        if further == reached:
            break
        reached = further
    return {account: (arrivals[account], hops[account]) for account in arrivals}


def trace(spark, rows, source="a"):
    return {r["user_id"]: (r["first_reached_ts_utc"], r["hops"]) for r in traced_funds(spark.createDataFrame(rows, TRANSFER), source).collect()}


def test_funds_only_move_on_after_they_arrived(spark):
    at = lambda hour: DAY + dt.timedelta(hours=hour)
    rows = [
        ("1", "a", "b", " Success", at(5)),
        ("2", "b", "c", "success", at(5)),  # at the same time: too early
        ("3", "b", "d", "success", at(6)),
        ("4", "d", "e", "success", at(7)),
        ("5", "a", "e", "success", at(9)),  # later than over d, but in one step
        ("6", "e", "f", "success", at(8)),  # only the longer way is early enough
        ("7", "e", "a", "success", at(10)),
        ("8", "a", "g", "failed", at(1)),
        ("9", "a", None, "success", at(1)),
        ("10", "a", "h", "success", None),
        ("11", None, "i", "success", at(9)),
    ]
    assert trace(spark, rows) == {"b": (at(5), 1), "d": (at(6), 2), "e": (at(7), 1), "f": (at(8), 4)}
    assert trace(spark, rows, "nobody") == trace(spark, []) == {}


def test_tracing_equals_a_slow_search(spark, sf001):
    choose = random.Random(2)
    links = [(choose.choice("abcdefghijkl"), choose.choice("abcdefghijkl"), DAY + dt.timedelta(hours=choose.randint(0, 40))) for _ in range(40)]
    assert trace(spark, [(str(i), s, r, "success", at) for i, (s, r, at) in enumerate(links)]) == slow_trace(links, "a")
    transfers = latest_transfers(Project(spark, sf001).p2p()).where("lower(trim(status)) = 'success'")
    links = [tuple(r) for r in transfers.select("sender_id", "receiver_id", "event_ts_utc").dropna().collect()]
    found = {r["user_id"]: (r["first_reached_ts_utc"], r["hops"]) for r in account_jobs.traced_funds(spark, sf001).collect()}
    assert len(found) > 100 and found == slow_trace(links, account_jobs.TRACED_ACCOUNT)


def test_misspelt_accounts_are_recognised(spark):
    trades = spark.createDataFrame([("u1", 5.0), (" U1", 2.0), (" U1", None), ("x", None), (None, 1.0), ("v ", 1.0)], "user_id string, trade_value_usd double")
    transfers = spark.createDataFrame([("x", "x"), ("u1", "V"), (None, "x")], "sender_id string, receiver_id string")
    users = spark.createDataFrame([("u1",), ("u1",), (None,), ("v",), (" v",)], "user_id string")
    found = {r["user_id"]: tuple(r[c] for c in ("trades", "sent", "received", "volume_usd", "registered_as")) for r in unregistered_accounts(trades, transfers, users).collect()}
    assert found == {" U1": (2, 0, 0, 2.0, "u1"), "x": (1, 1, 2, None, None), "v ": (1, 0, 0, 1.0, None), "V": (0, 0, 1, None, None)}
