"""The core jobs over the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from emberline.operators import (exports_sql, gridding_sql, impute_sql, matching_sql, merge_sql, profile_sql,
                                 stations_sql)
from emberline.plans import gaps, ingest, merges, profiling, tables, written
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("query,sql", [
    (tables.weather_cell_days, gridding_sql.CELL_DAY_WEATHER_SQL),
    (tables.fire_cell_days, gridding_sql.CELL_DAY_FIRES_SQL),
    (tables.joined_weather_fires, gridding_sql.JOINED_SQL),
    (tables.join_audit, gridding_sql.JOIN_AUDIT_SQL),
    (written.match_fires_to_weather, matching_sql.MATCH_FIRES_TO_WEATHER_SQL),
    (ingest.audit_station_feed, stations_sql.AUDIT_STATION_FEED_SQL),
    (gaps.impute_nearest_days, impute_sql.IMPUTE_NEAREST_DAYS_SQL),
    (merges.upsert_current_fires, merge_sql.UPSERT_CURRENT_FIRES_SQL),
    (merges.upsert_readings_latest, merge_sql.UPSERT_READINGS_LATEST_SQL),
    (ingest.source_row_counts, exports_sql.SOURCE_ROW_COUNTS_SQL),
    (gaps.forward_fill, impute_sql.FORWARD_FILL_SQL),
    (gaps.interpolate_linear, impute_sql.INTERPOLATE_LINEAR_SQL),
    (profiling.spearman_matrix, profile_sql.SPEARMAN_MATRIX_SQL),
])
def test_odd_tables_match_sql(spark, odd, query, sql):
    assert_matches(query(spark, odd), odd, sql)
