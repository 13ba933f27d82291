"""Jobs that write their tables: gridded weather and fires, their matches, and parsed exports.

Each job writes below an output folder (by default a fresh one below the
shared ``spark.checkpoint.dir``) and returns the stored table. What it leaves
out, and why, goes to a table beside it, and so do row counts:

* ``<out>/table``    -- the result
* ``<out>/rejected`` -- records or lines left out, where the job rejects any
* ``<out>/counts``   -- (name, rows)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import columns, contrast, exports, gridding, history, impute, matching
from emberline.plans.tables import fire_cell_days, weather_cell_days
from emberline.schema import CELL_DAY_KEY, MEASURES
from emberline.session import cut_lineage, scratch_path
from emberline.sources import tables


def _write_counts(out: str, *tables: tuple[DataFrame, dict[str, Column | bool]]) -> None:
    """Write how many rows of each table meet each named condition; tables are stored ones, so this only reads columns."""
    rows = []
    for df, named in tables:
        found = df.agg(*[F.count(F.when(c if isinstance(c, Column) else F.lit(c), 1)).alias(name) for name, c in named.items()])
        rows += found.first().asDict().items()
    df.sparkSession.createDataFrame(rows, "name string, rows long").coalesce(1).write.parquet(f"{out}/counts")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def grid_weather(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cell-day weather table; count readings, those without coordinates, and cell-days."""
    out = out or scratch_path(spark, "weather-cell-days")
    table = _stored(weather_cell_days(spark, folder), f"{out}/table")
    _write_counts(out, (tables.station_readings(spark, folder), {
        "readings": True, "without_coordinates": F.col("longitude").isNull() | F.col("latitude").isNull()}),
        (table, {"cell_days": True}))
    return table


def grid_fires(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cell-day fire table and the rejected fire records with the reason; count records at each step."""
    out = out or scratch_path(spark, "fire-cell-days")
    reports = tables.fire_reports(spark, folder)
    fires = cut_lineage(gridding.classify_fire_records(gridding.current_fire_reports(reports)))
    rejected = F.col("reject_reason").isNotNull()
    _stored(fires.where(rejected).drop("date"), f"{out}/rejected")
    table = _stored(gridding.grid_fire_records(fires.where(~rejected)), f"{out}/table")
    _write_counts(out, (reports, {"reports": True}), (fires, {"current_fires": True, "rejected": rejected}),
                  (table, {"cell_days": True}))
    return table


def join_weather_fires(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cell-days that have both weather and a fire; count the rows of both inputs and of the result."""
    out = out or scratch_path(spark, "weather-fires")
    weather, fires = cut_lineage(weather_cell_days(spark, folder)), cut_lineage(fire_cell_days(spark, folder))
    table = _stored(gridding.join_weather_fires(weather, fires), f"{out}/table")
    _write_counts(out, (weather, {"weather_cell_days": True}), (fires, {"fire_cell_days": True}), (table, {"joined": True}))
    return table


def match_fires_to_weather(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every usable fire with the nearest weather of its day; count fires matched in their own cell, nearby, and not.

    The cell-day join loses every fire whose own cell did not report that day; this keeps them.
    """
    out = out or scratch_path(spark, "matched-fires")
    fires = gridding.usable_fire_records(tables.fire_reports(spark, folder))
    table = _stored(matching.match_fires_to_weather(fires, weather_cell_days(spark, folder)), f"{out}/table")
    found, own = F.col("distance_km").isNotNull(), matching.in_own_cell()
    _write_counts(out, (table, {"own_cell": own, "nearby": found & ~own, "unmatched": ~found}))
    return table


def build_detection_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the table for early detection: every cell-day with weather, its recent weather, and whether a fire started.

    Counts cell-days with and without a fire, and fire cell-days without weather, which add no row.
    """
    out = out or scratch_path(spark, "detection-table")
    weather = gridding.grid_weather_cell_day(tables.station_readings(spark, folder), more=history.wind_vector())
    fires = cut_lineage(fire_cell_days(spark, folder))
    table = _stored(matching.detection_rows(weather, fires).where("n_readings is not null"), f"{out}/table")
    fire = F.col("fire") == 1
    unseen = fires.join(table.where(fire).select(*CELL_DAY_KEY), CELL_DAY_KEY, "left_anti")
    _write_counts(out, (table, {"with_fire": fire, "without_fire": ~fire}), (unseen, {"fire_without_weather": True}))
    return table


def contrast_fire_days(spark: SparkSession, folder: str) -> DataFrame:
    """Which weather sets fire days apart from fire-free days of the same cell and month, per feature."""
    return contrast.contrast_fire_days(build_detection_table(spark, folder))


def ingest_weather_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the readings parsed from the export lines, the lines left out, and data rows per file and in total.

    Raises ``ValueError`` if ``out`` lies inside the input folder, where later runs would take it for input.
    """
    out = out or scratch_path(spark, "weather-exports")
    if f"{_plain(out)}/".startswith(f"{_plain(folder)}/"):
        raise ValueError(f"output {out} lies inside the input folder {folder}")
    lines = tables.weather_csv_lines(spark, folder)
    _stored(exports.quarantined_lines(lines), f"{out}/rejected")
    _stored(exports.source_row_counts(lines), f"{out}/counts")
    return _stored(exports.parse_weather_exports(lines), f"{out}/table")


def _plain(path: str) -> str:
    """A path without its local scheme, doubled or trailing slashes and dots, for comparing folders."""
    scheme, mark, rest = path.partition("://")
    rest = rest if mark else path.removeprefix("file:")
    parts: list[str] = []
    for part in rest.split("/"):
        if part == ".." and parts:
            parts.pop()
        elif part not in ("", ".", ".."):
            parts.append(part)
    return f"{'' if not mark or scheme == 'file' else scheme}:/{'/'.join(parts)}"


def drop_empty_columns(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cell-day weather table without its all-null columns; returns the columns kept and their old positions."""
    weather = cut_lineage(weather_cell_days(spark, folder))
    kept = columns.non_empty_columns(weather)
    names = [r["column_name"] for r in kept.orderBy("position").collect()]
    _stored(weather.select(*names), f"{out or scratch_path(spark, 'weather-columns')}/table")
    return kept


def imputation_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cells filled by each step of the gap-filling cascade; with ``out``, the table after each step is saved there."""
    def keep(df: DataFrame, step: int, name: str) -> DataFrame:
        return _stored(df, f"{out}/step={step}-{name}") if out else cut_lineage(df)

    _, stages = impute.impute_cascade(weather_cell_days(spark, folder), MEASURES, materialize=keep)
    return impute.imputation_audit(stages, MEASURES)
