"""Hand-worked cases: small action and order histories with ties, exact
boundaries and short histories, checked value by value."""

import datetime as dt

import pytest

from tripseq.operators import  history, orders, recent
from tripseq.sources.tables import FUTURE_ORDERS, ORDER_LOG, USER_ACTIONS

ARRIVED = dt.datetime(2017, 3, 1)

# (userid, actionType, actionTime): user 1 has a tie at 2301, a gap of exactly
# 600 and one of 601; user 2 has a single action; user 3 acts on 15 January
# and 15 February 2017.
ACTIONS = [
    (1, 1, 1000), (1, 5, 1100), (1, 6, 1700), (1, 5, 2301), (1, 6, 2301), (1, 7, 5000),
    (2, 1, 500),
    (3, 5, 1484438400), (3, 1, 1487116800),
]

ORDERS = [
    (1, 10, 1700, 1, "Osaka", "Japan", "Asia", "train"),
    (1, 11, 2301, 0, "Osaka", "Japan", "Asia", "train"),
    (3, 12, 1487116800, 0, None, "France", "Europe", "train"),
    (4, 13, 86400, 1, "Lyon", "France", "Europe", "train"),
]


@pytest.fixture(scope="module")
def acts(spark):
    return spark.createDataFrame([(u, k, t, ARRIVED) for u, k, t in ACTIONS], USER_ACTIONS)


@pytest.fixture(scope="module")
def ords(spark):
    return spark.createDataFrame(ORDERS, ORDER_LOG)


@pytest.fixture(scope="module")
def future(spark):
    return spark.createDataFrame([(1, 1, "train"), (2, 0, "train"), (3, None, "test")], FUTURE_ORDERS)


def row(df, user):
    rows = df.where(f"userid = {user}").collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def values(d, prefix, n, start=1):
    return [d[f"{prefix}_{i}"] for i in range(start, start + n)]


def test_type_slots_and_deltas(acts):
    assert values(row(recent.recent_type_slots(acts), 1), "type", 6) == [7, 6, 5, 6, 5, 1]
    assert values(row(recent.recent_type_deltas(acts), 1), "delta", 5) == [1, 1, -1, 1, 4]


def test_gaps_and_differences(acts):
    gaps = recent.recent_gaps(acts)
    assert values(row(gaps, 1), "gap", 5) == [2699, 0, 601, 600, 100]
    assert values(row(gaps, 2), "gap", 5) == [None] * 5
    assert values(row(recent.recent_lag2_gaps(acts), 1), "lag2", 4) == [2699, 601, 1201, 700]
    assert values(row(recent.recent_second_differences(acts), 1), "diff2", 4) == [2699, -601, 1, 500]


def test_gap_statistics(acts):
    g = row(history.gap_stats(acts), 1)
    assert (g["gap_min"], g["gap_max"], g["gap_mean"], g["gap_median"], g["gap_sum"]) == (0, 2699, 800, 600, 4000)
    assert all(v is None for k, v in row(history.gap_stats(acts), 2).items() if k != "userid")
    e = row(history.gap_stats_excluding_recent(acts, 3), 1)
    assert (e["gap_min"], e["gap_max"], e["gap_mean"], e["gap_sum"]) == (100, 600, 350, 700)
    s = row(history.type_subset_gap_stats(acts), 1)
    assert (s["gap_min"], s["gap_max"], s["gap_sum"]) == (-601, 0, -1201)


def test_type_stats_plain_and_cascading(acts):
    p = row(recent.recent_type_stats(acts), 1)
    assert (p["type_min"], p["type_max"], p["type_mean"], p["type_median"], p["type_sum"], p["type_range"]) \
        == (1, 7, 5, 5.5, 30, 6)
    c = row(recent.recent_type_stats(acts, compat=True), 1)
    assert (c["type_min"], c["type_max"], c["type_mean"], c["type_median"]) == (1, 7, 4.75, 5)
    assert c["type_std"] == pytest.approx(2.1488, abs=1e-4)
    assert c["type_sum"] == pytest.approx(49.8988, abs=1e-4)
    assert c["type_range"] == pytest.approx(48.8988, abs=1e-4)


def test_place_counts(ords):
    assert row(orders.order_place_counts(ords), 1)["city_count"] == 2
    assert row(orders.order_place_counts(ords), 3)["city_count"] == 0
    assert row(orders.premium_place_counts(ords), 1)["city_count"] == 1
    assert row(orders.premium_place_counts(ords), 3)["city_count"] is None


def test_type_pair_gaps_and_last_day(acts):
    g = row(history.type_pair_gaps(acts), 1)
    assert (g["gap_6_5"], g["gap_7_6"], g["gap_5_4"]) == (0, 2699, None)
    assert row(history.last_day_type_share(acts), 3)["share"] is None
    assert row(history.last_day_type_share(acts, compat=True), 3)["share"] == 0.5


def test_premium_dates_keyed_by_user(ords):
    d = orders.premium_order_date_parts(ords)
    assert (row(d, 1)["last_year"], row(d, 1)["last_month"], row(d, 1)["last_day"]) == (1970, 1, 1)
    assert row(d, 3)["last_year"] is None
    assert (row(d, 4)["last_year"], row(d, 4)["last_day"]) == (1970, 2)


def test_population_share_sums_to_one(acts):
    shares = recent.recent_type_population_share(acts).toPandas()
    for k in range(1, 10):
        col = shares[f"type{k}_share"].dropna()
        if len(col):
            assert col.sum() == pytest.approx(1.0)
