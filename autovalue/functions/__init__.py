"""Column expressions shared by the operators.

Everything here builds JVM-side expressions (no Python UDFs), so the
operators that use them stay inside whole-stage code generation.
"""

from autovalue.functions.rounding import half_even, mean_half_even, strict_mean, weighted_strict_mean
from autovalue.functions.dates import as_date, years_between, recency_start
from autovalue.functions.text import integer_text
from autovalue.functions.bands import age_band, age_band_labels

__all__ = [
    "half_even",
    "mean_half_even",
    "strict_mean",
    "weighted_strict_mean",
    "as_date",
    "years_between",
    "recency_start",
    "integer_text",
    "age_band",
    "age_band_labels",
]
