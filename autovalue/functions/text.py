"""Text parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else (no blanks, no
# suffix such as the model-year marker).
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def integer_text(c: Column | str) -> Column:
    """Parse text that is an optional sign and ASCII digits; NULL otherwise.

    Spark's own cast trims blanks and accepts more forms, so the text is
    checked first.  The value is a ``decimal(38,0)`` so long digit strings do
    not overflow.
    """
    value = F.col(c) if isinstance(c, str) else c
    return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast("decimal(38,0)"))
