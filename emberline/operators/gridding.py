"""Snapping readings and fire reports to the daily 0.1 degree grid.

The grid turns two unrelated point sources into tables with the same key
(date, cell_x, cell_y). Both gridding steps are hash aggregates with map-side
partial aggregation, so a hot station or a hot fire cell is reduced inside
each scan task before anything is shuffled; the shuffle carries at most one
partial row per cell-day and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.calendar import season_of_date
from emberline.functions.dates import parse_loose_date
from emberline.functions.grid import cell_coordinate, cell_index
from emberline.functions.numbers import nan_to_null, parse_decimal
from emberline.operators.keyed import (largest_first, latest_first, preference, smallest_nulls_first,
                                       smallest_nulls_last)
from emberline.schema import CELL_DAY_KEY, MEASURES, TARGET

# Fire-report columns in table order.
FIRE_COLUMNS = [
    "fire_id", "fire_number", "ignition_date", "latitude", "longitude", "fire_size_ha",
    "fire_cause", "fire_centre", "fire_status", "reported_at", "remarks",
]

# Plausible extent of the study region, in degrees; fire records outside it
# (including those with swapped coordinates) are rejected.
LATITUDE_RANGE = (40.0, 70.0)
LONGITUDE_RANGE = (-145.0, -100.0)

#: Bits that mark where and when fires were reported, 64 to a row: at most half a million rows, at any size.
FIRE_BITS = 1 << 25


def clean_measures(readings: DataFrame, measures: list[str] = MEASURES,
                   text_measures: tuple[str, ...] = ("rel_hum",)) -> list:
    """Measure expressions with text parsed to numbers and NaN made null."""
    out = []
    for m in measures:
        if m in text_measures:
            out.append(parse_decimal(m).alias(m))
        else:
            out.append(nan_to_null(F.col(m).cast("double")).alias(m))
    return out


def grid_weather_cell_day(readings: DataFrame, measures: list[str] = MEASURES,
                          time_col: str = "obs_time", more: tuple = ()) -> DataFrame:
    """Mean of every measure per (date, cell_x, cell_y).

    Every reading counts, copies included; rows without coordinates are left
    out. ``n_readings`` is the number of readings in the cell-day. ``more``
    holds further aggregates over the cleaned measures, added as last columns.
    """
    located = readings.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    cells = located.select(
        F.to_date(F.col(time_col)).alias("date"),
        cell_index("longitude").alias("cell_x"),
        cell_index("latitude").alias("cell_y"),
        *clean_measures(located, measures),
    )
    agg = cells.groupBy(*CELL_DAY_KEY).agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.avg(m).alias(m) for m in measures],
        *more,
    )
    return agg.select(
        *CELL_DAY_KEY,
        cell_coordinate("cell_x").alias("longitude"),
        cell_coordinate("cell_y").alias("latitude"),
        *agg.columns[len(CELL_DAY_KEY):],
    )


def readings_near_fires(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Readings whose cell-day may have a fire: all of those that do, and some others.

    Most cell-days never see a fire, and ``join_weather_fires`` drops them only
    after their readings were shuffled and averaged. Here every reported place
    and day sets one bit, chosen by a hash; a reading stays if its bit is set.
    The bits are few enough to be broadcast, so readings are dropped as they
    are read. Hashes may collide: the join afterwards stays the exact test.
    """
    def bit(date):
        return F.pmod(F.xxhash64(date, cell_index("longitude"), cell_index("latitude")), F.lit(FIRE_BITS))

    word, at = F.shiftright("__bit", 6), (F.col("__bit") % 64).cast("int")
    marked = (reports.select(bit(parse_loose_date("ignition_date")).alias("__bit")).groupBy(word.alias("__word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(__bit % 64 as int))")).alias("__bits")))
    found = (F.col("__word") == word) & (F.getbit("__bits", at) == 1)
    return (readings.withColumn("__bit", bit(F.to_date("obs_time")))
            .join(F.broadcast(marked), found, "left_semi").drop("__bit"))


def fire_preference():
    """Preferred report of a fire: latest, then largest size (nulls last),
    then smallest status, then smallest remarks (nulls first); the remaining
    columns, known values first, only make the choice deterministic."""
    return preference(
        latest_first("reported_at"),
        largest_first("fire_size_ha"),
        F.col("fire_status"),
        smallest_nulls_first("remarks"),
        smallest_nulls_last("fire_number", "ignition_date", "latitude", "longitude",
                            "fire_cause", "fire_centre"),
    )


def current_fire_reports(reports: DataFrame, count_col: str | None = None) -> DataFrame:
    """One row per fire_id: its preferred report and how many reports it had.

    With ``count_col`` the input is already reduced (as from an earlier call)
    and the counts are summed, which merges batches of reports.
    """
    n = F.sum(count_col) if count_col else F.count(F.lit(1))
    return (reports.groupBy("fire_id")
            .agg(F.min_by(F.struct(*FIRE_COLUMNS), fire_preference()).alias("r"),
                 n.cast("long").alias("n_reports"))
            .select(*[F.col(f"r.{c}").alias(c) for c in FIRE_COLUMNS], "n_reports"))


def classify_fire_records(current: DataFrame) -> DataFrame:
    """Add the parsed ignition ``date`` and a ``reject_reason`` (null when usable)."""
    lat, lon, size = F.col("latitude"), F.col("longitude"), F.col("fire_size_ha")
    dated = current.withColumn("date", parse_loose_date("ignition_date"))
    reason = (
        F.when(F.col("date").isNull(), F.lit("unparsable ignition date"))
        .when(lat.isNull() | lon.isNull(), F.lit("missing coordinate"))
        .when((lat < LATITUDE_RANGE[0]) | (lat > LATITUDE_RANGE[1]), F.lit("latitude out of range"))
        .when((lon < LONGITUDE_RANGE[0]) | (lon > LONGITUDE_RANGE[1]), F.lit("longitude out of range"))
        .when(size < 0, F.lit("negative fire size"))
    )
    return dated.withColumn("reject_reason", reason)


def grid_fire_records(usable: DataFrame) -> DataFrame:
    """Total burned area and number of fires per cell-day of usable records."""
    cells = usable.select(
        "date",
        cell_index("longitude").alias("cell_x"),
        cell_index("latitude").alias("cell_y"),
        TARGET,
    )
    agg = cells.groupBy(*CELL_DAY_KEY).agg(
        F.coalesce(F.sum(TARGET), F.lit(0.0)).alias(TARGET),
        F.count(F.lit(1)).alias("n_fires"),
    )
    return agg.select(
        *CELL_DAY_KEY,
        cell_coordinate("cell_x").alias("longitude"),
        cell_coordinate("cell_y").alias("latitude"),
        TARGET, "n_fires",
    )


def usable_fire_records(reports: DataFrame) -> DataFrame:
    """Current fire records that can be gridded, with their parsed ``date``."""
    classified = classify_fire_records(current_fire_reports(reports))
    return classified.where(F.col("reject_reason").isNull()).drop("reject_reason")


def grid_fires_cell_day(reports: DataFrame) -> DataFrame:
    """Current fire records snapped to the grid, rejected records left out."""
    return grid_fire_records(usable_fire_records(reports))


def join_weather_fires(weather: DataFrame, fires: DataFrame, how: str = "inner") -> DataFrame:
    """Cell-days having both weather and a fire.

    Both inputs are aggregates keyed by (date, cell_x, cell_y), so each side
    is already hash-partitioned on the join key and the sort-merge join adds
    no shuffle; adaptive execution turns it into a broadcast join when the
    fire side is measured to be small at run time.
    """
    f = fires.select(*CELL_DAY_KEY, TARGET, "n_fires")
    return weather.join(f, CELL_DAY_KEY, how)


def season_cell_fire_summary(joined: DataFrame) -> DataFrame:
    """Per season and cell: fire days, burned area, fires and mean air temperature."""
    return (joined.withColumn("season", season_of_date("date"))
            .groupBy("season", "cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("fire_days"),
                 F.sum(TARGET).alias("total_ha"),
                 F.sum("n_fires").cast("long").alias("n_fires"),
                 F.avg("air_temp").alias("mean_air_temp")))
