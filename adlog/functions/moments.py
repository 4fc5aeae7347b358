"""Request times as whole seconds, read from the log's own text.

Only a real date and time written exactly as ``yyyy-MM-dd HH:mm:ss`` counts. Seconds are those of a
calendar without time zones, so a difference of two moments never contains a clock change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"


def seconds(name: str = "requestdate") -> Column:
    """Seconds from 1970 to the moment in a text column; NULL if it holds none."""
    moment = F.col(name)
    part = lambda start: F.substring(moment, start, 2).cast("long")
    days = F.unix_date(F.substring(moment, 1, 10).try_cast("date")).cast("long")
    return F.when(moment.rlike(MOMENT), days * 86400 + part(12) * 3600 + part(15) * 60 + part(18))


def day(name: str = "requestdate") -> Column:
    """The first ten characters if they have the form of a date, else NULL."""
    return F.when(F.col(name).rlike(DAY), F.substring(name, 1, 10))
