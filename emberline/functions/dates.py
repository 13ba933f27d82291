"""Date parsing for the loosely formatted date text of fire reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.numbers import strip_ws

# Accepted spellings of a date, each guarded by a shape check so that the
# parser never guesses: ISO date, ISO date with a time of day (the time is
# dropped), slashed date, and eight packed digits.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
    (r"^\d{8}$", "yyyyMMdd"),
]


def parse_loose_date(col: Column | str) -> Column:
    """Parse text in any of ``DATE_FORMATS`` to a date; other text is null.

    Impossible dates (such as 2019-02-30) are null as well.
    """
    t = strip_ws(col)
    options = [
        F.when(t.rlike(pattern), F.try_to_timestamp(t, F.lit(fmt)))
        for pattern, fmt in DATE_FORMATS
    ]
    return F.to_date(F.coalesce(*options))
