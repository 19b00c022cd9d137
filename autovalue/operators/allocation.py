"""Spreading vehicles over places with limited room so that they fetch the most in total.

Every place charges an entry fee and every vehicle goes where its value less the
fee is highest.  Fees are adjusted until each place draws as many vehicles as it
has room for; such a division can't be improved.  One pass over the vehicles
gives the demand at the current fees as a few sums, so only those leave the
executors.  The handful of vehicles by which the counts then still differ is
moved at the least loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autovalue.sources.workspace import stored

#: Share of the total value a plan may fall short of the best one.
TOLERANCE = 0.002


def room_by_share(items: int, weights: list[int]) -> list[int]:
    """``items`` divided in proportion to ``weights``, each part rounded up; equal parts if all weights are 0."""
    if not any(weights):
        weights = [1] * len(weights)
    return [-(-items * w // sum(weights)) for w in weights]


def _choices(worth: pd.Series, fees: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each item gains at each place after its fee, and its best place."""
    gains = np.stack(worth.to_numpy()) - fees
    return gains, gains.argmax(1)


def _demand(offers: DataFrame, fees: np.ndarray, blur: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items each place draws, the same when gains within about ``blur`` share an item, and how that reacts to fees."""
    n = len(fees)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((n + 2, n))
        for batch in batches:
            if len(batch):
                gains, best = _choices(batch["worth"], fees)
                shares = np.exp((gains - gains.max(1, keepdims=True)) / blur)
                shares /= shares.sum(1, keepdims=True)
                sums += np.vstack([np.bincount(best, minlength=n), shares.sum(0), shares.T @ shares])
        yield pd.DataFrame({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = offers.select("worth").mapInPandas(count, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect()
    sums = np.zeros((n + 2) * n)
    for cell, value in cells:
        sums[cell] = value
    sums = sums.reshape(n + 2, n)
    return sums[0], sums[1], (np.diag(sums[1]) - sums[2:]) / blur


def entry_fees(offers: DataFrame, room: np.ndarray, widest: float, finest: float) -> np.ndarray:
    """Fees at which the places draw close to ``room`` items.

    Demand is first taken as blurred by ``widest``, where it reacts smoothly to
    fees, then ever more sharply down to ``finest``, and at last as it is.
    """
    fees, blur = np.zeros(len(room)), max(widest, finest)
    best, least, idle = fees, np.inf, 0
    while idle < 3 and least > len(room):
        drawn, blurred, slope = _demand(offers, fees, blur)
        balanced = np.abs(blurred - room).sum() < 0.2 * room.sum()
        if blur == finest:
            over = np.maximum(drawn - room, 0).sum()
            best, least, idle = (fees, over, 0) if over < least else (best, least, idle + 1)
        # Newton's step, kept to where demand is close to linear; only differences between fees matter.
        surplus = (drawn if blur == finest and balanced else blurred) - room
        step = np.linalg.lstsq(slope + np.eye(len(room)) * 1e-9 * slope.max(), surplus, rcond=None)[0]
        fees = fees + np.clip(step - np.median(step), -3 * blur, 3 * blur)
        blur = max(blur * (0.3 if balanced else 0.7), finest)
    return best


def cheapest_moves(worth: np.ndarray, at: np.ndarray, surplus: np.ndarray) -> np.ndarray:
    """New places of items so that no place has a ``surplus``, at the least total loss.

    ``at`` must be the best division for its own counts.  Each step follows the
    cheapest chain of moves from a place with too many items to one with too few.
    """
    at, surplus, n = at.copy(), surplus.copy(), len(surplus)
    loss, mover = np.full((n, n), np.inf), np.zeros((n, n), int)
    changed = set(range(n))
    while surplus.max() > 0:
        for p in changed:
            own = np.flatnonzero(at == p)
            loss[p] = np.inf
            if len(own):
                gaps = worth[own, p][:, None] - worth[own]
                mover[p], loss[p] = own[gaps.argmin(0)], gaps.min(0)
            loss[p, p] = np.inf
        cost, before = np.where(surplus > 0, 0.0, np.inf), np.full(n, -1)
        for _ in range(n - 1):
            through = cost[:, None] + loss
            better = through.min(0) < cost - 1e-12
            before[better], cost[better] = through.argmin(0)[better], through.min(0)[better]
        place = int(np.where(surplus < 0, cost, np.inf).argmin())
        surplus[place] += 1
        changed = {place}
        while before[place] >= 0:
            at[mover[before[place], place]] = place
            place = int(before[place])
            changed.add(place)
        surplus[place] -= 1
    return at


def allocate(items: DataFrame, room: list[int], tolerance: float = TOLERANCE) -> DataFrame:
    """Give every item one place, at most ``room[i]`` items to place ``i``, for the highest total value.

    ``items`` has a unique whole-number ``id`` and ``values``, an array with the item's value of
    0 or more at each place, never NULL.  Returns them with ``place``, an index into
    ``room``.  The total is at most the share ``tolerance`` below the best possible.
    Places together must have room for all items.
    """
    spark, open_ = items.sparkSession, [i for i, r in enumerate(room) if r > 0]
    sizes = np.array([room[i] for i in open_], float)
    value = lambda i: F.col("values")[i].cast("double")
    n, low, high = items.agg(
        F.count("*"), F.avg(F.array_min("values").cast("double")), F.avg(F.array_max("values").cast("double"))
    ).first()
    if sum(room) < n:
        raise ValueError(f"room for {sum(room)} items, not for {n}")
    if not n:
        return items.withColumn("place", F.lit(None).cast("int"))
    # Equal items would all choose the same place: each gets small bonuses of its own, which bound the shortfall.
    bonus = max(tolerance * low, 1e-9)
    own = lambda i: F.pmod(F.xxhash64("id", "spare", F.lit(i)), F.lit(1 << 30)) * (bonus / (1 << 30))
    # Room that stays free is taken by spare items, worth the same everywhere, so that all places fill up.
    spare = spark.range(1, sum(room) - n + 1).select(
        F.lit(None).cast("long").alias("id"), F.col("id").alias("spare"), F.array(*[own(i) for i in open_]).alias("worth")
    ) if sum(room) > n else None
    offers = items.withColumn("spare", F.lit(0).cast("long")).select("id", "spare", F.array(*[value(i) + own(i) for i in open_]).alias("worth"))
    offers = stored(offers if spare is None else offers.unionByName(spare))
    fees = entry_fees(offers, sizes, (high - low) / 2, bonus / 4)

    @F.pandas_udf("int")
    def best_place(worth: pd.Series) -> pd.Series:
        return pd.Series(_choices(worth, fees)[1])

    placed = stored(offers.withColumn("at", best_place("worth")))
    surplus = -sizes.astype(int)
    for at, count in placed.groupBy("at").count().collect():
        surplus[at] += count
    over = int(np.maximum(surplus, 0).sum())
    # No more than ``over`` items ever leave one place for another.
    gaps = placed.select("id", "spare", "at", F.col("worth")[F.col("at")].alias("here"), F.posexplode("worth").alias("to", "there"))
    nearest = Window.partitionBy("at", "to").orderBy(F.col("here") - F.col("there"), "id", "spare")
    movable = gaps.where("at != to").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= over)
    chosen = movable.select(F.col("id").alias("_id"), F.col("spare").alias("_spare")).distinct()
    rows = placed.join(chosen, F.col("id").eqNullSafe(F.col("_id")) & (F.col("spare") == F.col("_spare")), "left_semi").collect() if over else []
    moved: list[tuple[int, int]] = []
    if rows:
        before = np.array([r["at"] for r in rows])
        after = cheapest_moves(np.array([r["worth"] for r in rows]), before, surplus)
        moved = [(rows[i]["id"], int(after[i])) for i in np.flatnonzero(after != before) if rows[i]["id"] is not None]
    moves = spark.createDataFrame(moved, "id long, _to int")
    index = F.array(*[F.lit(i) for i in open_])
    places = placed.where("id IS NOT NULL").join(moves, "id", "left").select("id", index[F.coalesce("_to", "at")].alias("place"))
    return items.join(places, "id")
