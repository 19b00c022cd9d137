"""Vehicles are spread over provinces for the highest total value within each province's room."""

import itertools
import random
from collections import Counter
from decimal import Decimal as D

import numpy as np
import pytest

from autovalue.operators.allocation import TOLERANCE, allocate, cheapest_moves, room_by_share
from autovalue.plans import queries


def best_total(values, room):
    """The highest total of any allowed plan, by trying all."""
    plans = itertools.product(range(len(room)), repeat=len(values))
    fits = (p for p in plans if all(p.count(i) <= r for i, r in enumerate(room)))
    return max(sum(v[i] for v, i in zip(values, p)) for p in fits)


def upper_bound(values, room):
    """A total no plan can exceed: whatever places charge, it is at most all best gains after fees plus the fees of all room."""
    values, room = np.array(values), np.array(room, float)
    fees, least = np.zeros(len(room)), np.inf
    for i in range(4000):
        gains = values - fees
        least = min(least, gains.max(1).sum() + fees @ room)
        surplus = np.bincount(gains.argmax(1), minlength=len(room)) - room
        fees = np.maximum(fees + values.mean() * 0.1 / (1 + i / 20) * surplus / np.abs(surplus).max(), 0)
    return least


@pytest.mark.parametrize("room", [[2, 2, 2], [6, 1, 1], [0, 3, 4]])
def test_small_plans_are_the_best_of_all(spark, room):
    rng = random.Random(sum(room) + room[0])
    values = [[rng.randrange(50, 99) for _ in room] for _ in range(5)] + [[60, 70, 80]]
    plan = allocate(spark.createDataFrame(list(enumerate(values)), "id long, values array<int>"), room).collect()
    assert sorted(r.id for r in plan) == list(range(6))
    assert all(n <= room[i] for i, n in Counter(r.place for r in plan).items())
    assert sum(r["values"][r.place] for r in plan) >= (1 - TOLERANCE) * best_total(values, room)


def test_equal_items_are_spread_too(spark):
    items = spark.range(3000).selectExpr("id", "array(10.0D, 9.0D, 8.0D, 7.0D) AS values")
    plan = allocate(items, [100, 900, 1500, 700]).groupBy("place").count().collect()
    assert {r.place: r["count"] for r in plan} == {0: 100, 1: 900, 2: 1500, 3: 500}


def test_no_items_and_too_little_room(spark):
    items = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, values array<double>")
    assert allocate(items.limit(0), [0, 0]).collect() == []
    with pytest.raises(ValueError):
        allocate(items, [1, 0])


def test_moves_follow_the_cheapest_chain():
    worth = np.array([[9.0, 8.9, 0.0], [9.0, 1.0, 0.0], [0.0, 5.0, 4.8]])
    assert cheapest_moves(worth, np.array([0, 0, 1]), np.array([1, 0, -1])).tolist() == [1, 0, 2]


def test_room_is_shared_by_weight_and_rounded_up():
    assert room_by_share(10, [1, 2, 0]) == [4, 7, 0]
    assert room_by_share(10, [0, 0, 0]) == [4, 4, 4]


def test_unsold_cars_fill_no_province_beyond_its_share(spark, data_root):
    d = f"{data_root}/sf0.01"
    plan = queries.stock_allocation_plan(spark, d).collect()
    scores = queries.fleet_scores(spark, d).where("select_partition_month = DATE'2018-09-17'")
    unsold = spark.read.parquet(f"{d}/fleet.parquet").where("is_sold = 0").select("car_id")
    prices = {}
    for r in scores.join(unsold, "car_id").select("car_id", "select_model_id", "province", "pm").distinct().collect():
        prices.setdefault(r.car_id, {}).setdefault(r.province, []).append(r.pm)
    prices = {c: {p: sum(v) / len(v) for p, v in at.items()} for c, at in prices.items() if all(None not in v for v in at.values())}
    assert len(plan) == len(prices) and {r.car_id for r in plan} == prices.keys()
    for r in plan:
        own = prices[r.car_id]
        assert abs(r.value - own[r.province]) <= D("0.00005") and abs(r.best_value - max(own.values())) <= D("0.00005")

    names = sorted(next(iter(prices.values())))
    listed = Counter(r.province for r in queries.clean_listings(spark, d).select("province").collect())
    total = sum(listed[p] for p in names)
    room = [-(-len(plan) * listed[p] // total) for p in names]
    places = [names.index(r.province) for r in plan]
    assert all(n <= room[p] for p, n in Counter(places).items())
    values = [[float(prices[r.car_id][p]) for p in names] for r in plan]
    assert float(sum(r.value for r in plan)) >= 0.995 * upper_bound(values, room)
