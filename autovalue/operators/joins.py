"""Joins against lookup tables, and the spreading of rows before a fan-out.

No join here is hinted.  A lookup table derived from data (tracked ids, thin
trim groups, modal dates, key prices) is written once to the shared working
folder, so Spark knows its size in bytes and picks the join itself: a broadcast
while that is small, else a shuffle join whose skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.sources.workspace import stored


def small_side(df: DataFrame, cache: bool = False) -> DataFrame:
    """The lookup side of a join; with ``cache`` it is computed once, written and read back."""
    return stored(df) if cache else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; keeps one copy of each key."""
    r = right
    renamed = {k: f"__right_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(r[renamed[k]])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*renamed.values())


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-distribute ``df`` over the session's shuffle parallelism.

    Used on a small input right before a large fan-out (one row per request
    and province): the input shuffle is cheap, and the explicit partition
    count keeps adaptive execution from merging the small input into a
    single task that would then do all of the expanded work.  Rows are
    placed by a hash of ``cols``, which differs from the grouping hash of an
    aggregate on the same columns, so the planner keeps this exchange.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, F.xxhash64(*[F.col(c) for c in cols])) if cols else df.repartition(n)


def spread_in_order(df: DataFrame, *cols: str) -> DataFrame:
    """Distribute ``df`` like :func:`spread`, but by ranges of ``cols``.

    Rows that share the first of ``cols`` then lie in one partition or a few
    neighbouring ones.  A later aggregate by that column sends about one row
    per group through its shuffle, not one per group and partition.
    """
    return df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)
