"""DuckDB statements of the column-screening reports."""

from emberline.operators.gridding_sql import CELL_DAY_WEATHER_SQL, JOINED_SQL
from emberline.schema import JOINED_COLUMNS, MEASURES, TARGET, WEATHER_COLUMNS

_TYPES = {"date": "date", "cell_x": "bigint", "cell_y": "bigint", "n_readings": "bigint",
          "n_fires": "bigint"}


def _type(c: str) -> str:
    return _TYPES.get(c, "double")


def _coverage(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, count({c}) AS non_null, count(*) AS rows FROM {table}"
        for i, c in enumerate(cols))


# Columns of the cell-day weather table holding at least one value.
DROP_EMPTY_COLUMNS_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL})
SELECT column_name, CAST(position AS INTEGER) AS position FROM ({_coverage("w", WEATHER_COLUMNS)}) c
WHERE non_null > 0 ORDER BY position
"""


def _near_constant(c: str, i: int) -> str:
    return f"""SELECT {i} AS pos, '{c}' AS column_name, (SELECT count({c}) FROM w) AS non_null,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM w WHERE {c} IS NOT NULL GROUP BY {c})) AS top"""


# Share of each measure's commonest value; dropped above 99%.
DROP_NEAR_CONSTANT_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL}),
s AS ({" UNION ALL ".join(_near_constant(c, i) for i, c in enumerate(MEASURES))})
SELECT column_name, non_null, CASE WHEN non_null > 0 THEN top / non_null END AS top_share,
       COALESCE(CASE WHEN non_null > 0 THEN top / non_null END > 0.99, false) AS dropped
FROM s ORDER BY pos
"""

_CANDIDATES = [c for c in JOINED_COLUMNS if c not in ("date", "cell_x", "cell_y", "longitude", "latitude")]

# Numeric joined-table columns strictly under 30% missing.
KEY_COLUMNS_SQL = f"""
WITH j AS ({JOINED_SQL}),
c AS ({_coverage("j", JOINED_COLUMNS)})
SELECT column_name, CAST(position AS INTEGER) AS position, 100.0 * (rows - non_null) / rows AS missing_percent
FROM c WHERE column_name IN ({", ".join(f"'{c}'" for c in _CANDIDATES)})
  AND 100.0 * (rows - non_null) / rows < 30
"""

# Position, name, type and non-null count per joined-table column.
SCHEMA_PROFILE_SQL = f"""
WITH j AS ({JOINED_SQL}),
c AS ({_coverage("j", JOINED_COLUMNS)}),
t AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{_type(c)}')" for c in JOINED_COLUMNS)}) v(column_name, spark_type))
SELECT CAST(position AS INTEGER) AS position, column_name, spark_type, non_null, rows
FROM c JOIN t USING (column_name) ORDER BY position
"""

# Null count and percent of joined-table columns with gaps.
MISSING_PROFILE_SQL = f"""
WITH j AS ({JOINED_SQL}),
c AS ({_coverage("j", JOINED_COLUMNS)})
SELECT column_name, rows - non_null AS total, 100.0 * (rows - non_null) / rows AS percent
FROM c WHERE rows > non_null ORDER BY total DESC, position
"""

# The joined table narrowed to the listed features that exist.
SELECT_EXISTING_COLUMNS_SQL = f"""
SELECT date, cell_x, cell_y, air_temp, rel_hum, wind_speed, precipitation, dew_point, {TARGET}
FROM ({JOINED_SQL}) j
"""
