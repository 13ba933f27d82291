"""Calendar fields derived from a date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Meteorological seasons by calendar month.
SEASON_MONTHS = {
    "Winter": [12, 1, 2],
    "Spring": [3, 4, 5],
    "Summer": [6, 7, 8],
    "Fall": [9, 10, 11],
}


def season(month: Column | str) -> Column:
    """Season name of a month number (December to February is Winter)."""
    m = F.col(month) if isinstance(month, str) else month
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when(m.isin(months), F.lit(name)) if expr is None
                else expr.when(m.isin(months), F.lit(name)))
    return expr


def season_of_date(date: Column | str) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return season(F.month(d))


def calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Add ``year``, ``month`` and ``day_of_year`` where absent."""
    d = F.col(date)
    extra = {}
    for name, expr in (("year", F.year(d)), ("month", F.month(d)),
                       ("day_of_year", F.dayofyear(d))):
        if name not in df.columns:
            extra[name] = expr
    return df.withColumns(extra) if extra else df
