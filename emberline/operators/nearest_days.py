"""Gap filling from the nearest days of the same cell."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.schema import MEASURES


def nearest_mean(days: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """``values`` (one per day, days ascending) with every NaN replaced by the mean of the ``k`` nearest known ones.

    Of two equally near days the earlier counts first. Without any known value the NaNs stay.
    """
    gaps, known = np.flatnonzero(np.isnan(values)), np.flatnonzero(~np.isnan(values))
    if not len(gaps) or not len(known):
        return values
    # The k known days before a gap and the k after it hold its k nearest.
    place = np.searchsorted(known, gaps)[:, None] + np.arange(-k, k)
    there = (place >= 0) & (place < len(known))
    around = known[np.clip(place, 0, len(known) - 1)]
    apart = np.where(there, np.abs(days[around] - days[gaps][:, None]), np.iinfo(np.int64).max)
    chosen = np.argsort(apart, axis=1, kind="stable")[:, :k]
    there, near = np.take_along_axis(there, chosen, 1), np.take_along_axis(values[around], chosen, 1)
    out = values.copy()
    out[gaps] = np.where(there, near, 0).sum(1) / there.sum(1)
    return out


def impute_nearest_days(weather: DataFrame, measures: list[str] = MEASURES, k: int = 5) -> DataFrame:
    """Fill each gap with the mean of the same cell's ``k`` nearest days that have the value.

    Only original values are used, and known values stay. The rows of a cell
    are worked on together: one a day, so their number is bounded by the time
    the table covers and not by the number of readings.
    """
    def fill(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("date")
        days = cell["date"].cast(pa.int32()).to_numpy().astype(np.int64)
        for m in measures:
            column = cell[m]
            if 0 < column.null_count < len(column):
                filled = nearest_mean(days, column.to_numpy(), k)
                cell = cell.set_column(cell.schema.get_field_index(m), m, pa.array(filled))
        return cell

    return weather.withColumns({m: F.col(m).cast("double") for m in measures}).groupBy("cell_x", "cell_y") \
        .applyInArrow(fill, weather.schema)
