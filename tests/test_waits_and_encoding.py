"""Waits for the premium service, and categories as purchase rates."""

import pytest
from tripseq.operators import waits
from tripseq.plans import encoding


def test_open_waits_count_until_the_last_order(spark):
    day = 86_400
    rows = [(1, 10, 0, 0), (1, 11, 4 * day, 1), (1, 11, 4 * day, 1), (2, 12, 0, 0), (2, 13, 10 * day, 0)]
    orders = spark.createDataFrame(rows, "userid long, orderid long, orderTime long, orderType int")
    assert [tuple(r) for r in waits.premium_wait_curve(orders).collect()] == [(0, 4, 2, 1, 0.5)]


def test_own_fold_has_no_influence(spark):
    """Made-up users: changing labels in fold 0 changes no rate of fold 0. A city counts in any spelling of its case."""
    profiles = spark.createDataFrame([(i, "F" if i % 3 else None, "A", "80s") for i in range(40)], "userid long, gender string, province string, age string")
    orders = spark.createDataFrame([(i, i, 5, (None, "Lomaa", "LOMAA ", "Ålen")[i % 4]) for i in range(40)], "userid long, orderid long, orderTime long, city string")
    rates = []
    for label in (0, 1):
        future = [(i, "test" if i > 35 else "train", None if i > 35 else label if i % 5 == 0 else i % 2) for i in range(40)]
        found = encoding.purchase_rate_encoding(profiles, orders, spark.createDataFrame(future, "userid long, split string, orderType int"))
        rates.append({r.userid: r for r in found.collect()})
    assert all(rates[0][u] == rates[1][u] for u in range(0, 36, 5))
    assert rates[0][39].gender_rate != rates[1][39].gender_rate
    assert rates[0][37].city_rate == rates[0][38].city_rate
