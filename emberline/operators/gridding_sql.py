"""DuckDB statements of the gridding results, used to test the Spark jobs.

They run over views named like the raw tables and spell out each result
independently of the DataFrame code.
"""

from emberline.schema import MEASURES

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _clean(m: str) -> str:
    if m == "rel_hum":
        t = _TRIM.format(c=m)
        return f"CASE WHEN regexp_matches({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END AS {m}"
    return f"CASE WHEN NOT isnan({m}) THEN {m} END AS {m}"


# Cell-day weather: mean of each measure per date and 0.1 degree cell.
CELL_DAY_WEATHER_SQL = f"""
WITH r AS (
  SELECT CAST(obs_time AS DATE) AS date,
         CAST(round_even(CAST(longitude AS DOUBLE) * 10, 0) AS BIGINT) AS cell_x,
         CAST(round_even(CAST(latitude AS DOUBLE) * 10, 0) AS BIGINT) AS cell_y,
         {", ".join(_clean(m) for m in MEASURES)}
  FROM station_readings
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT date, cell_x, cell_y, cell_x / 10.0 AS longitude, cell_y / 10.0 AS latitude,
       count(*) AS n_readings, {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
FROM r GROUP BY date, cell_x, cell_y
"""

_DATE = r"regexp_replace(ignition_date, '^\s+|\s+$', '', 'g')"

# Current report per fire: latest, largest, smallest status, smallest remarks.
CURRENT_FIRES_SQL = """
SELECT fire_id, fire_number, ignition_date, latitude, longitude, fire_size_ha, fire_cause,
       fire_centre, fire_status, reported_at, remarks, n_reports
FROM (
  SELECT *, row_number() OVER (PARTITION BY fire_id ORDER BY reported_at DESC,
           fire_size_ha DESC NULLS LAST, fire_status ASC NULLS FIRST, remarks ASC NULLS FIRST,
           fire_number NULLS LAST, ignition_date NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
           fire_cause NULLS LAST, fire_centre NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY fire_id) AS n_reports
  FROM fire_reports)
WHERE rn = 1
"""

# Cell-day fires: total size of usable current records per date and cell.
CELL_DAY_FIRES_SQL = f"""
WITH cur AS ({CURRENT_FIRES_SQL}),
d AS (
  SELECT *, CAST(COALESCE(
      CASE WHEN regexp_matches({_DATE}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({_DATE}, '%Y-%m-%d') END,
      CASE WHEN regexp_matches({_DATE}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') THEN try_strptime({_DATE}, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches({_DATE}, '^\\d{{4}}/\\d{{2}}/\\d{{2}}$') THEN try_strptime({_DATE}, '%Y/%m/%d') END,
      CASE WHEN regexp_matches({_DATE}, '^\\d{{8}}$') THEN try_strptime({_DATE}, '%Y%m%d') END) AS DATE) AS date
  FROM cur),
ok AS (
  SELECT date, CAST(round_even(longitude * 10, 0) AS BIGINT) AS cell_x,
         CAST(round_even(latitude * 10, 0) AS BIGINT) AS cell_y, fire_size_ha
  FROM d
  WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude BETWEEN 40 AND 70 AND longitude BETWEEN -145 AND -100
    AND NOT COALESCE(fire_size_ha < 0, false))
SELECT date, cell_x, cell_y, cell_x / 10.0 AS longitude, cell_y / 10.0 AS latitude,
       COALESCE(sum(fire_size_ha), 0.0) AS fire_size_ha, count(*) AS n_fires
FROM ok GROUP BY date, cell_x, cell_y
"""

# Cell-days having both weather and a fire.
JOINED_SQL = f"""
SELECT w.*, f.fire_size_ha, f.n_fires
FROM ({CELL_DAY_WEATHER_SQL}) w
JOIN ({CELL_DAY_FIRES_SQL}) f USING (date, cell_x, cell_y)
"""

# Per season and cell: fire days, burned area, fires and mean air temperature.
SEASON_CELL_SUMMARY_SQL = f"""
SELECT CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       cell_x, cell_y, count(*) AS fire_days, sum(fire_size_ha) AS total_ha,
       CAST(sum(n_fires) AS BIGINT) AS n_fires, avg(air_temp) AS mean_air_temp
FROM ({JOINED_SQL}) j GROUP BY ALL
"""

# Rows and keys of cell-day weather and cell-day fires, and what their join keeps.
JOIN_AUDIT_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL}), f AS ({CELL_DAY_FIRES_SQL}),
l AS (SELECT date, cell_x, cell_y, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT date, cell_x, cell_y, count(*) AS n FROM f GROUP BY ALL)
SELECT (SELECT count(*) FROM w) AS left_rows, (SELECT count(*) FROM f) AS right_rows,
       (SELECT count(*) FROM l) AS left_keys, (SELECT count(*) FROM r) AS right_keys,
       (SELECT count(*) FROM l JOIN r USING (date, cell_x, cell_y)) AS matched_keys,
       (SELECT count(*) FROM w JOIN f USING (date, cell_x, cell_y)) AS result_rows
"""
