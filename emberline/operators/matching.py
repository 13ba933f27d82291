"""Matching fires to weather: by distance on the same day, and by the next fire of a cell.

Neither compares all fires with all weather. Distances are only computed
between a fire and the cell-days that share its date and one of the map tiles
its circle touches; the next fire of a cell-day comes from one pass over the
days of its cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.calendar import calendar_features
from emberline.functions.grid import EARTH_RADIUS_KM, cell_index, great_circle_km
from emberline.operators.history import HISTORY, add_history
from emberline.schema import CELL_DAY_KEY, MEASURES, TARGET, WEATHER_COLUMNS

#: Side of a map tile in cells, and tiles around the earth.
TILE = 5
_AROUND = 3600 // TILE


def _tiles(longitude: str, latitude: str, km: float) -> Column:
    """All tiles (x, y) that a circle around a point may touch; the circle spans more longitude the nearer the poles."""
    reach = (km + 0.001) / EARTH_RADIUS_KM
    up = math.degrees(reach)
    wide = F.degrees(F.asin(F.least(F.sin(F.lit(reach)) / F.greatest(F.cos(F.radians(latitude)), F.lit(1e-9)), F.lit(1.0))))
    wide = F.when(F.abs(latitude) + up >= 90, 180.0).otherwise(wide)

    def span(centre: str, half) -> Column:
        # Half a cell more on either side: a cell's centre may lie inside though its rounded index is the next one.
        low, high = (F.floor((F.col(centre) * 10 + sign * (10 * half + 1)) / TILE) for sign in (-1, 1))
        return F.sequence(low, high)

    xs = F.array_distinct(F.transform(span(longitude, wide), lambda x: F.pmod(x, F.lit(_AROUND))))
    return F.flatten(F.transform(xs, lambda x: F.transform(span(latitude, F.lit(up)), lambda y: F.struct(
        x.alias("tile_x"), y.alias("tile_y")))))


def match_fires_to_weather(fires: DataFrame, weather: DataFrame, km: float = 50.0) -> DataFrame:
    """Every fire with the weather of the nearest cell that reported on its date, at most ``km`` away.

    ``fires`` holds one row per ``fire_id`` with ``date``, ``longitude``,
    ``latitude`` and its size. Distances run from the fire to the centre of
    the cell; ties go to the smaller cell_x, then cell_y. A fire without such a
    cell is kept, with nulls in the weather columns.
    """
    f = fires.select("fire_id", "date", "longitude", "latitude", TARGET)
    asked = f.select("fire_id", "date", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"),
                     F.inline(_tiles("longitude", "latitude", km)))
    cells = weather.withColumns({"tile_x": F.pmod(F.floor(F.col("cell_x") / TILE), F.lit(_AROUND)),
                                 "tile_y": F.floor(F.col("cell_y") / TILE)})
    near = (asked.join(cells, ["date", "tile_x", "tile_y"])
            .withColumn("distance_km", great_circle_km(F.col("lon"), F.col("lat"), F.col("longitude"), F.col("latitude")))
            .where(F.col("distance_km") <= km))
    best = near.groupBy("fire_id").agg(F.min(F.struct(
        "distance_km", F.col("cell_x").alias("weather_cell_x"), F.col("cell_y").alias("weather_cell_y"), *MEASURES)).alias("w"))
    return f.join(best, "fire_id", "left").select(
        *f.columns, *[F.col(f"w.{c}").alias(c) for c in ("weather_cell_x", "weather_cell_y", "distance_km", *MEASURES)])


def in_own_cell() -> Column:
    """True where a matched fire's weather is that of its own cell."""
    return (F.col("weather_cell_x") == cell_index("longitude")) & (F.col("weather_cell_y") == cell_index("latitude"))


def detection_rows(weather: DataFrame, fires: DataFrame) -> DataFrame:
    """Cell-days with weather or a fire: recent weather, whether a fire started, and days to the cell's next fire.

    ``weather`` is the cell-day table with a wind vector. ``n_readings`` is
    null where there was a fire but no weather; these rows only serve the days
    before them. Nothing but ``days_to_next_fire`` looks at later days.
    """
    both = add_history(weather).join(fires.select(*CELL_DAY_KEY, TARGET, "n_fires"), CELL_DAY_KEY, "full")
    onward = Window.partitionBy("cell_x", "cell_y").orderBy(F.unix_date("date")).rowsBetween(0, Window.unboundedFollowing)
    fire_date = F.when(F.col("n_fires").isNotNull(), F.col("date"))
    return calendar_features(both.select(*WEATHER_COLUMNS, *HISTORY, TARGET, "n_fires", F.datediff(
        F.min(fire_date).over(onward), "date").alias("days_to_next_fire"))).select(
            *WEATHER_COLUMNS, *HISTORY, "year", "month", "day_of_year",
            F.col("n_fires").isNotNull().cast("int").alias("fire"),
            F.coalesce("n_fires", F.lit(0).cast("long")).alias("n_fires"),
            F.coalesce(TARGET, F.lit(0.0)).alias(TARGET), "days_to_next_fire")
