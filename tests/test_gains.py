"""Yearly gains against a queue of purchases, on made-up trades and on all sample trades."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from ledgerline.operators.facts import latest_trades
from ledgerline.operators.gains import realized_gains
from ledgerline.plans import account_jobs
from ledgerline.plans.project import Project

COLUMNS = ["user_id", "token_id", "event_ts_utc", "trade_id", "side", "price_usd", "quantity"]
TRADE = "user_id string, token_id string, event_ts_utc timestamp_ntz, trade_id string, side string, price_usd double, quantity double, status string"


def slow_gains(trades):
    """(sold, unmatched, proceeds, cost) for each account, token and year, by taking single purchases from a queue."""
    held, found = defaultdict(deque), defaultdict(lambda: [0.0] * 4)
    for user, token, time, _, side, price, quantity in sorted(trades):
        queue = held[user, token]
        if side == "BUY":
            queue.append([quantity, price])
            continue
        year = found[user, token, time.year]
        year[0] += quantity
        while quantity > 0 and queue:
            units = min(quantity, queue[0][0])
            year[2] += units * price
            year[3] += units * queue[0][1]
            quantity -= units
            queue[0][0] -= units
            if queue[0][0] <= 0:
                queue.popleft()
        year[1] += quantity
    return found


def check(gains, trades):
    found = {(r["user_id"], r["token_id"], r["year"]): r for r in gains.collect()}
    units, value = defaultdict(float), defaultdict(float)
    for user, token, _, _, _, price, quantity in trades:
        units[user, token] += quantity
        value[user, token] += quantity * price
    expected = slow_gains(trades)
    assert found.keys() == expected.keys()
    for key, (sold, unmatched, proceeds, cost) in expected.items():
        row = found[key]
        assert [row["sold_quantity"], row["unmatched_quantity"]] == pytest.approx([sold, unmatched], abs=1e-9 * units[key[:2]])
        assert [row["proceeds_usd"], row["cost_usd"], row["gain_usd"]] == pytest.approx([proceeds, cost, proceeds - cost], abs=1e-9 * value[key[:2]])


def test_sales_use_up_the_earliest_purchases(spark):
    at = lambda day: dt.datetime(2023, 12, 25) + dt.timedelta(days=day)
    rows = [
        ("u", "A", at(0), "1", "SELL", 9.0, 1.0),  # nothing bought yet, and never made up for
        ("u", "A", at(1), "2", "BUY", 10.0, 3.0),
        ("u", "A", at(2), "3", "BUY", 20.0, 3.0),
        ("u", "A", at(3), "4", "SELL", 30.0, 2.0),
        ("u", "A", at(9), "6", "SELL", 40.0, 2.0),  # the next year: one unit of each purchase
        ("u", "A", at(9), "5", "BUY", 50.0, 1.0),
        ("u", "B", at(9), "7", "BUY", 50.0, 1.0),
    ]
    unusable = [("u", "A", at(4), "8", "SELL", None, 1.0, "FILLED"), (None, "A", at(4), "9", "SELL", 1.0, 1.0, "FILLED"), ("u", "A", at(4), "10", "SELL", 1.0, 1.0, "FAILED")]
    gains = realized_gains(spark.createDataFrame([(*r, "FILLED") for r in rows] + unusable, TRADE))
    found = sorted(tuple(r) for r in gains.collect())
    assert found == [("u", "A", 2023, 3.0, 1.0, 60.0, 20.0, 40.0), ("u", "A", 2024, 2.0, 0.0, 80.0, 30.0, 50.0)]
    assert realized_gains(spark.createDataFrame([], TRADE)).count() == 0


def test_gains_equal_those_of_a_queue(spark, sf001):
    choose = random.Random(5)
    start = dt.datetime(2022, 12, 30)
    rows = [
        (choose.choice("uv"), choose.choice("AB"), start + dt.timedelta(hours=choose.randint(0, 12_000) // 7), str(i), choose.choice(["BUY", "SELL"]), float(choose.randint(1, 9)), choose.random() * 5)
        for i in range(600)
    ]
    table = spark.createDataFrame([(*r, "FILLED") for r in rows], TRADE)
    check(realized_gains(table), rows)
    check(realized_gains(table, block_seconds=10**6), rows)
    usable = latest_trades(Project(spark, sf001).trades()).where("status = 'FILLED' and side in ('BUY', 'SELL') and price_usd > 0 and quantity > 0")
    usable = usable.where("price_usd < double('inf') and quantity < double('inf')").select(*COLUMNS).dropna()
    check(account_jobs.realized_gains_yearly(spark, sf001), [tuple(r) for r in usable.collect()])
