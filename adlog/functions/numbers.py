"""Number cleaning for fields of raw log lines.

Raw fields are untrusted text. An integer field keeps its value only when the
text is an optional sign followed by ASCII digits and fits a signed 32-bit
integer; anything else, including surrounding blanks and decimals, becomes 0.
A double field keeps whatever parses as a double (surrounding blanks, exponents,
``NaN`` and ``Infinity`` included); anything else becomes 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal integer, anchored on the whole value (\A and \z, so a trailing
# newline does not slip through as it would with $).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def clean_int(col: Column) -> Column:
    """Text to a 32-bit integer, 0 when it is not a clean in-range integer."""
    return F.coalesce(
        F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int")),
        F.lit(0),
    )


def clean_double(col: Column) -> Column:
    """Text to a double, 0.0 when it does not parse."""
    return F.coalesce(col.try_cast("double"), F.lit(0.0))
