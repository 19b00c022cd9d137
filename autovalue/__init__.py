"""Used-vehicle price analytics on Spark.

The package cleans market listings, selects comparable vehicles, counts
supply, turns a fleet into dated valuation requests, scores them with a
pluggable price model and publishes per-vehicle, per-province, scenario and
ad hoc valuations.  Every operator is a ``DataFrame -> DataFrame`` function;
the jobs in :mod:`autovalue.plans` compose them.
"""

from datetime import date

#: Run date used when a job is not given one (the date the bundled tables
#: were extracted).  Jobs never read the clock.
DEFAULT_AS_OF = date(2018, 9, 17)

__all__ = ["DEFAULT_AS_OF"]
