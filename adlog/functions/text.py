"""Small string expressions shared by the operators.

Everything here returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text(name: str) -> Column:
    """A string column with NULL read as the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def non_empty(name: str) -> Column:
    """True when the column holds a non-empty string; NULL counts as empty.

    Written as two simple comparisons (rather than on ``coalesce``) so that
    Catalyst can push it into the Parquet scan.
    """
    return F.col(name).isNotNull() & (F.col(name) != F.lit(""))


def first_chars(col: Column, n: int) -> Column:
    """The first ``n`` characters of a string, the whole string when shorter."""
    return F.substring(col, 1, n)
