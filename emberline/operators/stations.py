"""Checks of the readings feed against the station registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.grid import cell_index
from emberline.functions.numbers import strip_ws

STATION_KEY = ["network_name", "native_id"]


def with_station_key(df: DataFrame) -> DataFrame:
    """Network and station codes trimmed and in upper case, as both tables write them now and then."""
    return df.withColumns({c: F.upper(strip_ws(F.col(c))) for c in STATION_KEY})


def _cell() -> Column:
    return F.struct(cell_index("longitude").alias("x"), cell_index("latitude").alias("y"))


def audit_station_feed(stations: DataFrame, readings: DataFrame, late_hours: int = 24) -> DataFrame:
    """One row per station found in the registry or in the feed, with what is odd about its readings.

    ``outside_service`` counts readings dated outside every service period of
    the station, ``moved_rows`` those placed in another grid cell than the
    registry's; both are null for stations that are not registered. Readings
    are reduced to one row per station and day before days are compared, so a
    station that reports very often costs no more than others after the scan.
    """
    registry = with_station_key(stations).groupBy(*STATION_KEY).agg(
        F.count("*").alias("registry_rows"), F.collect_set(F.struct("active_from", "active_to")).alias("periods"),
        F.collect_set(_cell()).alias("cells"))
    day = F.to_date("obs_time")
    served = F.exists("periods", lambda p: (day >= p["active_from"]) & F.coalesce(day <= p["active_to"], F.lit(True)))
    placed = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    days = (with_station_key(readings).join(registry, STATION_KEY, "left")
            .groupBy(*STATION_KEY, day.alias("day")).agg(
                F.count("*").alias("n_rows"), F.countDistinct("obs_time").alias("n_observations"),
                F.min("obs_time").alias("first_obs"), F.max("obs_time").alias("last_obs"),
                F.count_if(F.col("received_at") > F.col("obs_time") + F.expr(f"INTERVAL {late_hours} HOURS")).alias("late_rows"),
                F.count_if(~served).alias("outside_service"),
                F.count_if(placed & ~F.array_contains("cells", _cell())).alias("moved_rows")))
    earlier = F.lag("day").over(Window.partitionBy(*STATION_KEY).orderBy("day"))
    counts = ["n_rows", "n_observations", "days_reported", "late_rows", "outside_service", "moved_rows"]
    fed = days.withColumn("gap", F.datediff("day", earlier)).groupBy(*STATION_KEY).agg(
        *[F.sum(c).alias(c) for c in counts if c != "days_reported"], F.count("day").alias("days_reported"),
        F.min("first_obs").alias("first_obs"), F.max("last_obs").alias("last_obs"), F.max("gap").alias("longest_gap_days"))
    both = registry.select(*STATION_KEY, "registry_rows").join(fed, STATION_KEY, "full")
    filled = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ["registry_rows", *counts]}
    for c in ("outside_service", "moved_rows"):
        filled[c] = F.when(F.col("registry_rows").isNotNull(), filled[c])
    return both.withColumns(filled).select(
        *STATION_KEY, "registry_rows", "n_rows", "n_observations", "days_reported", "first_obs", "last_obs",
        "longest_gap_days", "late_rows", "outside_service", "moved_rows")
