"""Continuous versions of the market counts over listings arriving as files.

Cleaning is a stateless filter with a fixed run date, so late or reordered
listings are never dropped and no watermark is needed.  Counts are kept in
Spark's fault-tolerant state store and each micro-batch appends the groups it
changed, tagged with the batch id, to a change log; the current table is the
latest entry of every group.  A replayed batch appends the same values
again, so reading the latest entry is exact after any restart.
"""

from autovalue.streaming.listings import (
    current_province_supply,
    current_series_counts,
    listings_stream,
    read_clean_sink,
    run_clean_listings,
    run_province_supply,
    run_series_counts,
)

__all__ = [
    "listings_stream",
    "run_clean_listings",
    "read_clean_sink",
    "run_series_counts",
    "current_series_counts",
    "run_province_supply",
    "current_province_supply",
]
