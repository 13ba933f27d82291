"""Picking one row per key by an explicit preference order, skew-safe.

The preference is written as an ascending sort key and applied with
``min_by``, a declarative aggregate with map-side partial aggregation. A key
holding a large share of all rows is therefore reduced inside each map task
and never gathered into one task, which a ``row_number`` window would do.
The same aggregate combines already-reduced batches, so merging is
associative: any order or grouping of batches gives the same result.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime.datetime(1970, 1, 1)


def latest_first(ts: str) -> Column:
    """Ascending key putting the latest timestamp (with or without zone) first."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return (epoch - F.col(ts).cast("timestamp_ntz")).alias(f"{ts}_desc")


def largest_first(col: str) -> list[Column]:
    """Ascending keys putting the largest number first and nulls last."""
    return [F.col(col).isNull().alias(f"{col}_null"), (-F.col(col)).alias(f"{col}_neg")]


def smallest_nulls_first(col: str) -> list[Column]:
    return [F.col(col).isNotNull().alias(f"{col}_set"), F.col(col).alias(col)]


def preference(*parts: Column | list[Column]) -> Column:
    """Struct of sort keys compared left to right, smallest preferred."""
    flat: list[Column] = []
    for p in parts:
        flat.extend(p if isinstance(p, list) else [p])
    return F.struct(*flat)


def smallest_nulls_last(*cols: str) -> list[Column]:
    """Ascending keys preferring known values, then the smaller one."""
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return out
