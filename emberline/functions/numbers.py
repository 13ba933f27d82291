"""Number parsing and cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent. Anything else -- "NA", "1d", "45%" -- is not
# a number. Spark's own cast would accept "1d" and "1f", so the text is
# checked against this pattern before casting.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column | str) -> Column:
    """Trim leading and trailing white space of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(col: Column | str) -> Column:
    """Text to double: trimmed plain decimals parse, all other text is null."""
    t = strip_ws(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes SQL NULL, so aggregates skip it like a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
