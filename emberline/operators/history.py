"""Fire-weather features of a cell-day from its readings and the cell's recent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.gridding import grid_weather_cell_day
from emberline.schema import CELL_DAY_KEY

_USED = ["max_temp", "min_temp", "precipitation", "wind_speed", "wind_direction"]


HISTORY = ["temp_range", "wind_u", "wind_v", "precip_30d", "days_since_rain"]


def wind_vector() -> tuple:
    """Aggregates over readings: the mean wind vector's parts to the east and to the north."""
    angle = F.radians("wind_direction")

    def wind(part):
        return F.round(F.avg(-F.col("wind_speed") * part), 6) + F.lit(0.0)  # no negative zero

    return wind(F.sin(angle)).alias("wind_u"), wind(F.cos(angle)).alias("wind_v")


def add_history(daily: DataFrame, days: int = 30) -> DataFrame:
    """Add temperature range, recent precipitation and days since rain to one row per day of a cell."""
    cell = Window.partitionBy("cell_x", "cell_y").orderBy(F.unix_date("date"))
    rain = F.max(F.when(F.col("precipitation") > 0, F.col("date"))).over(cell.rangeBetween(Window.unboundedPreceding, 0))
    return daily.withColumns({"temp_range": F.col("max_temp") - F.col("min_temp"),
                              "precip_30d": F.sum("precipitation").over(cell.rangeBetween(1 - days, 0)),
                              "days_since_rain": F.datediff("date", rain)})


def weather_history_features(readings: DataFrame, days: int = 30) -> DataFrame:
    """Temperature range, mean wind vector, recent precipitation and days since rain per cell-day.

    The wind vector points where the wind blows to: ``wind_u`` east and
    ``wind_v`` north. ``precip_30d`` covers the ``days`` calendar days that end
    on the row's date. Days without a precipitation value are unknown, not
    dry or wet. Readings are averaged first, so the windows hold one row per
    day of a cell.
    """
    return add_history(grid_weather_cell_day(readings, _USED, more=wind_vector()), days).select(*CELL_DAY_KEY, *HISTORY)
