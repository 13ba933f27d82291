"""Jobs that write: what they store, leave out and count, read back from their output folder."""

import pytest
from pyspark.sql import functions as F

from emberline.operators import exports_sql, gridding_sql, matching_sql
from emberline.plans import written
from emberline.sources import tables
from tests.oracle import assert_matches, duck


def counts(spark, out):
    return {r["name"]: r["rows"] for r in spark.read.parquet(f"{out}/counts").collect()}


def rows_of(folder, sql):
    return int(duck(folder, f"SELECT count(*) AS n FROM ({sql})")["n"][0])


def test_weather_grid_is_written_and_counted(spark, sf001, tmp_path):
    out = str(tmp_path / "weather")
    assert_matches(written.grid_weather(spark, sf001, out), sf001, gridding_sql.CELL_DAY_WEATHER_SQL)
    assert_matches(spark.read.parquet(f"{out}/table"), sf001, gridding_sql.CELL_DAY_WEATHER_SQL)
    assert counts(spark, out) == {
        "readings": rows_of(sf001, "FROM station_readings"),
        "without_coordinates": rows_of(sf001, "FROM station_readings WHERE longitude IS NULL OR latitude IS NULL"),
        "cell_days": rows_of(sf001, gridding_sql.CELL_DAY_WEATHER_SQL)}


def test_fire_grid_keeps_rejected_records_with_their_reason(spark, sf001, tmp_path):
    out = str(tmp_path / "fires")
    assert_matches(written.grid_fires(spark, sf001, out), sf001, gridding_sql.CELL_DAY_FIRES_SQL)
    rejected = spark.read.parquet(f"{out}/rejected")
    n = counts(spark, out)
    assert rejected.count() == n["rejected"] > 0 and rejected.where("reject_reason is null").count() == 0
    assert n["reports"] == rows_of(sf001, "FROM fire_reports")
    assert n["current_fires"] == rows_of(sf001, "SELECT DISTINCT fire_id FROM fire_reports")
    fires = spark.read.parquet(f"{out}/table")
    assert n["cell_days"] == fires.count() and fires.agg(F.sum("n_fires")).first()[0] == n["current_fires"] - n["rejected"]


def test_join_counts_both_inputs(spark, sf001, tmp_path):
    out = str(tmp_path / "joined")
    assert_matches(written.join_weather_fires(spark, sf001, out), sf001, gridding_sql.JOINED_SQL)
    assert counts(spark, out) == {"weather_cell_days": rows_of(sf001, gridding_sql.CELL_DAY_WEATHER_SQL),
                                  "fire_cell_days": rows_of(sf001, gridding_sql.CELL_DAY_FIRES_SQL),
                                  "joined": rows_of(sf001, gridding_sql.JOINED_SQL)}


def test_fires_take_the_nearest_weather_of_their_day(spark, sf001, tmp_path):
    out = str(tmp_path / "matched")
    matched = written.match_fires_to_weather(spark, sf001, out)
    assert_matches(matched, sf001, matching_sql.MATCH_FIRES_TO_WEATHER_SQL)
    n = counts(spark, out)
    assert sum(n.values()) == matched.count() and n["nearby"] > 0
    assert n["unmatched"] == matched.where("distance_km is null").count()


def test_detection_table_matches_sql_and_the_join(spark, sf001, tmp_path):
    out = str(tmp_path / "detection")
    table = written.build_detection_table(spark, sf001, out)
    assert_matches(table, sf001, matching_sql.DETECTION_TABLE_SQL, rel=2e-6)
    n = counts(spark, out)
    assert n["with_fire"] == table.where("fire = 1").count() == rows_of(sf001, gridding_sql.JOINED_SQL)
    assert n["without_fire"] == table.where("fire = 0").count()
    assert n["with_fire"] + n["fire_without_weather"] == rows_of(sf001, gridding_sql.CELL_DAY_FIRES_SQL)


def test_exports_are_written_with_lines_left_out_and_counts(spark, sf001, tmp_path):
    out = str(tmp_path / "exports")
    readings = written.ingest_weather_exports(spark, sf001, out)
    assert spark.read.parquet(f"{out}/table").count() == readings.count() > 0
    left_out = spark.read.parquet(f"{out}/rejected")
    assert left_out.where("n_fields = header_fields").count() == 0 < left_out.count()
    assert_matches(spark.read.parquet(f"{out}/counts"), sf001, exports_sql.SOURCE_ROW_COUNTS_SQL)
    for inside in (f"{sf001}/new", f"file://{sf001}//a/../b", sf001):
        with pytest.raises(ValueError, match="inside the input folder"):
            written.ingest_weather_exports(spark, sf001, inside)


def test_table_without_empty_columns_is_written(spark, sf001, tmp_path):
    kept = {r["column_name"] for r in written.drop_empty_columns(spark, sf001, str(tmp_path / "columns")).collect()}
    table = spark.read.parquet(str(tmp_path / "columns" / "table"))
    assert set(table.columns) == kept and "standard_snow" not in kept
    assert table.count() == rows_of(sf001, gridding_sql.CELL_DAY_WEATHER_SQL)


def test_gap_filling_stages_are_saved_on_request(spark, sf001, tmp_path):
    audit = {r["step"]: r["remaining"] for r in written.imputation_audit(spark, sf001, str(tmp_path / "steps")).collect()}
    saved = {int(p.name.split("=")[1].split("-")[0]): p for p in (tmp_path / "steps").iterdir()}
    assert {0, 1} <= set(saved)
    from emberline.operators.impute import null_cells
    from emberline.schema import MEASURES
    assert {k: null_cells(spark.read.parquet(str(p)), MEASURES).first()[0] for k, p in saved.items()} == \
        {k: audit[k] for k in saved}


def test_usable_fires_are_those_that_are_gridded(spark, sf001):
    from emberline.operators.gridding import usable_fire_records
    assert usable_fire_records(tables.fire_reports(spark, sf001)).where("date is null or fire_size_ha < 0").count() == 0
