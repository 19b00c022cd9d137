"""Right-closed age bands used for retention curves."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain(value: Decimal) -> str:
    text = format(value.normalize(), "f")
    return text


def age_band_labels(width: float = 0.75, top: float = 10) -> list[str]:
    """Labels ``(lo,hi]`` of the bands ``0, width, 2*width, ...`` closed by ``top``.

    Numbers are written without trailing zeros, e.g. ``(0,0.75]``, ``(9.75,10]``.
    """
    w = Decimal(str(width))
    t = Decimal(str(top))
    breaks = []
    edge = Decimal(0)
    while edge < t:
        breaks.append(edge)
        edge += w
    breaks.append(t)
    return [f"({_plain(lo)},{_plain(hi)}]" for lo, hi in zip(breaks, breaks[1:])]


def age_band(c: Column | str, width: float = 0.75, top: float = 10) -> Column:
    """Label of the right-closed band holding the value; NULL outside ``(0, top]``."""
    value = F.col(c) if isinstance(c, str) else c
    labels = age_band_labels(width, top)
    index = F.ceil(value / F.lit(Decimal(str(width))))
    inside = (value > 0) & (value <= F.lit(Decimal(str(top))))
    return F.when(inside, F.element_at(F.array(*[F.lit(x) for x in labels]), index.cast("int")))
