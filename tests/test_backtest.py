"""The monthly backtest against a plain version, and its independence of later rows."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripseq.plans.backtest import BINS, DAY, HORIZON, PRIOR, monthly_backtest, month_starts

CUTOFFS = month_starts(date(2016, 2, 1), date(2016, 10, 1))
SECONDS = [(c - date(1970, 1, 1)).days * DAY for c in CUTOFFS]


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up users: the more order steps one takes, the likelier are premium orders; some rows are dirty or copies."""
    rng = np.random.default_rng(5)
    actions, orders = [(1, None, SECONDS[0]), (2, 99, SECONDS[0]), (3, 5, None), (3, 5, 1500000000000)], []
    for user in range(150):
        keen = rng.random()
        times = rng.integers(SECONDS[0] - 40 * DAY, SECONDS[-1] + 40 * DAY, rng.integers(0, 25)).tolist()
        actions += [(user, int(9 if rng.random() < keen else rng.integers(1, 8)), t) for t in times]
        orders += [(user, 1000 * user + i, t + 5, int(rng.random() < keen)) for i, t in enumerate(times[:4])]
    orders += orders[:30] + [(777, 999_999, SECONDS[3], 1), (778, 999_998, SECONDS[3] - 1, 1)]
    return (spark.createDataFrame(actions, "userid long, actionType int, actionTime long"),
            spark.createDataFrame(orders, "userid long, orderid long, orderTime long, orderType int"))


def bins_at(now, actions, orders):
    """A user's features before `now`, in bins; None for users without rows."""
    actions, orders = [a for a in actions if a[1] < now], [o for o in orders if o[1] < now]
    steps, premiums = [a for a in actions if a[0] >= 8], [o for o in orders if o[0] == 1]
    if not actions and not orders:
        return None
    groups = (actions, steps, orders, premiums)
    fading = [8 * sum(0.5 ** sum(t < c < now for c in SECONDS) for _, t in g) for g in groups]
    last = [max((t for _, t in g), default=None) for g in (actions + orders, steps, orders, premiums)]
    days = [None if t is None else (now - t) / DAY for t in (*last, min(t for _, t in actions + orders))]
    return [0 if v is None else min(math.floor(2 * math.log2(v + 1)) + 1, BINS - 1) for v in (*map(len, groups), *fading, *days)]


def plain_backtest(actions, orders):
    valid = {(a.userid, a.actionType, a.actionTime, i) for i, a in enumerate(actions)
             if a.actionType in range(1, 10) and a.actionTime is not None and 0 <= a.actionTime <= 10**10}
    once = {o.orderid: o for o in orders}.values()
    users = {u: ([(k, t) for v, k, t, _ in valid if v == u], [(o.orderType, o.orderTime) for o in once if o.userid == u])
             for u in {v[0] for v in valid} | {o.userid for o in once}}
    rows, known = [], {}
    for day, now in zip(CUTOFFS, SECONDS):
        seen = [(bins_at(now, *u), any(k == 1 and now <= t < now + HORIZON for k, t in u[1])) for u in users.values()]
        known[now] = seen = [s for s in seen if s[0]]
        learnt = [s for then, part in known.items() if then + HORIZON <= now for s in part]
        buyers = sum(y for _, y in learnt)
        auc, positives = None, sum(y for _, y in seen)
        if 0 < buyers < len(learnt) and 0 < positives < len(seen):
            usual = buyers / (len(learnt) - buyers)

            def weight(i, b):
                same = [y for bins, y in learnt if bins[i] == b]
                return math.log((sum(same) + PRIOR * usual) / (len(same) - sum(same) + PRIOR) / usual) if same else 0.0

            table = {(i, b): weight(i, b) for bins, _ in seen for i, b in enumerate(bins)}
            scores = [(round(sum(table[p] for p in enumerate(bins)), 9), y) for bins, y in seen]
            won = [(a > b) + 0.5 * (a == b) for a, y in scores if y for b, z in scores if not z]
            auc = sum(won) / len(won)
        rows.append((day, len(seen), positives, auc))
    return rows


def found(actions, orders, cutoffs=CUTOFFS):
    return [tuple(r) for r in monthly_backtest(actions, orders, cutoffs).orderBy("cutoff").collect()]


def test_equals_plain_version(tables):
    got, expected = found(*tables), plain_backtest(tables[0].collect(), tables[1].collect())
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3] for r in got] == [r[3] and pytest.approx(r[3], abs=2e-3) for r in expected]
    assert sum(r[3] is not None for r in got) >= 6


def test_later_rows_change_nothing(tables):
    actions, orders = tables
    for i in (2, 5):
        end = SECONDS[i] + HORIZON
        assert found(actions.where(F.col("actionTime") < end), orders.where(F.col("orderTime") < end))[i] == found(actions, orders)[i]


def test_without_rows(tables):
    actions, orders = (t.where("false") for t in tables)
    assert found(actions, orders, CUTOFFS[:2]) == [(c, 0, 0, None) for c in CUTOFFS[:2]]
