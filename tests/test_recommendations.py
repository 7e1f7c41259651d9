"""Token recommendations: groups of made-up users, no use of later trades, and hits on the sample trades."""

import datetime as dt
import random

from ledgerline.operators.facts import latest_trades
from ledgerline.operators.recommendations import hit_share, recommend_tokens
from ledgerline.plans import account_jobs
from ledgerline.plans.project import Project

CUTOFF, UNTIL = account_jobs.RECOMMENDED_AT, account_jobs.SCREENED_AT
TRADE = "user_id string, token_id string, status string, event_ts_utc timestamp_ntz"
BEFORE, AFTER = CUTOFF - dt.timedelta(days=3), CUTOFF + dt.timedelta(days=3)


def test_tokens_of_the_own_group_come_first(spark):
    choose = random.Random(1)
    rows = [(f"{group}{i}", f"{group}-{token}", "FILLED", BEFORE) for group, size in (("a", 300), ("b", 90)) for i in range(size) for token in choose.sample(range(12), 4)]
    later = [("b1", "a-1", "FILLED", AFTER), ("new", "a-1", "FILLED", AFTER), ("b1", "late", "FILLED", CUTOFF), ("x", "b-1", "FAILED", BEFORE), (None, "n", "FILLED", BEFORE), ("n", None, "FILLED", BEFORE)]
    found = sorted(tuple(r) for r in recommend_tokens(spark.createDataFrame(rows + later, TRADE), CUTOFF).collect())
    own = {(user, token) for user, token, *_ in rows}
    assert len(found) == 390 * 5 == len({(u, t) for u, _, t in found}) and [rank for _, rank, _ in found] == [1, 2, 3, 4, 5] * 390
    assert all(user[0] == token[0] and (user, token) not in own for user, _, token in found)
    assert found == sorted(tuple(r) for r in recommend_tokens(spark.createDataFrame(rows, TRADE), CUTOFF).collect())


def test_all_candidates_where_there_are_few(spark):
    rows = [("u", "A"), ("u", "B"), ("v", "B"), ("w", "C"), ("w", "B"), ("all", "A"), ("all", "B"), ("all", "C")]
    trades = spark.createDataFrame([(*r, "FILLED", BEFORE) for r in rows] + [("v", "C", "FILLED", AFTER), ("u", "D", "FILLED", AFTER)], TRADE)
    found = sorted(tuple(r) for r in recommend_tokens(trades, CUTOFF).collect())
    assert found == [("u", 1, "C"), ("v", 1, "A"), ("v", 2, "C"), ("w", 1, "A")]
    assert tuple(hit_share(recommend_tokens(trades, CUTOFF), trades, CUTOFF, UNTIL).first()) == (1, 1)
    assert tuple(hit_share(recommend_tokens(trades, CUTOFF, offered=1), trades, CUTOFF, UNTIL).first()) == (1, 0)
    assert recommend_tokens(trades.limit(0), CUTOFF).count() == 0


def test_users_take_up_what_they_are_offered(spark, sf001):
    trades = latest_trades(Project(spark, sf001).trades()).cache()
    judged, hit = hit_share(account_jobs.token_recommendations(spark, sf001), trades, CUTOFF, UNTIL).first()
    same, popular = hit_share(recommend_tokens(trades, CUTOFF, personal=False), trades, CUTOFF, UNTIL).first()
    trades.unpersist()
    assert judged == same > 100 and hit >= 0.8 * popular > 0
