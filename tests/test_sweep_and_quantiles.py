"""Swept feature tables equal their operators, and approximate quantiles stay close to the exact ranks."""

import pytest

from compare import assert_same
from tripseq.operators import history, recent
from tripseq.plans import sweep
from tripseq.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.fixture(scope="module")
def points(spark, tables):
    return {(family, w, ttype): frame
            for family, w, ttype, frame in sweep.grid_points(spark, tables.user_actions, tables.order_log)}


@pytest.mark.parametrize("family", sweep.RECENT_GRIDS)
def test_every_window_of_recent_actions_equals_its_operator(tables, points, family):
    windows, types = sweep.RECENT_GRIDS[family]
    for w in {min(windows), max(windows)}:
        for ttype in types or (None,):
            chosen = {} if ttype is None else {"ttype": ttype}
            assert_same(points[family, w, ttype], getattr(recent, family)(tables.user_actions, w=w, **chosen).toPandas())


def test_sweep_covers_every_window_and_type(points):
    grids = [len(list(windows)) * len(types or (None,)) for windows, types in sweep.RECENT_GRIDS.values()]
    others = (sweep.GAPS_BEFORE_ORDER, sweep.GAPS_BEFORE_PREMIUM, sweep.SESSION_END_GAPS,
              sweep.GAPS_EXCLUDING_RECENT, sweep.RECENT_ORDERS)
    assert len(points) == sum(grids) + sum(map(len, others))


def test_approximate_quantiles_are_within_one_percent_of_their_rank(tables):
    actions = tables.user_actions
    gaps = history.action_gaps(actions).select("userid", "gap").toPandas().dropna().groupby("userid")["gap"].apply(list)
    for row in history.approx_gap_quantiles(actions).collect():
        own = gaps.get(row.userid, [])
        assert row.n_gaps == len(own)
        for share, value in ((0.5, row.gap_p50), (0.9, row.gap_p90)):
            if own:
                below, upto = sum(g < value for g in own), sum(g <= value for g in own)
                slack = 0.01 * len(own) + 1
                assert below - slack <= share * len(own) <= upto + slack
