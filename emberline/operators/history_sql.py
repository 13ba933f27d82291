"""DuckDB statement of the weather history features, used to test the Spark job."""

from emberline.operators.gridding_sql import CELL_DAY_WEATHER_SQL

WEATHER_HISTORY_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL}),
wind AS (
  SELECT CAST(obs_time AS DATE) AS date,
         CAST(round_even(CAST(longitude AS DOUBLE) * 10, 0) AS BIGINT) AS cell_x,
         CAST(round_even(CAST(latitude AS DOUBLE) * 10, 0) AS BIGINT) AS cell_y,
         round(avg(-wind_speed * sin(radians(wind_direction))), 6) AS wind_u,
         round(avg(-wind_speed * cos(radians(wind_direction))), 6) AS wind_v
  FROM station_readings
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(wind_speed) AND NOT isnan(wind_direction)
  GROUP BY ALL)
SELECT w.date, w.cell_x, w.cell_y, max_temp - min_temp AS temp_range, wind_u, wind_v,
       sum(precipitation) OVER (PARTITION BY w.cell_x, w.cell_y ORDER BY w.date
                                RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS precip_30d,
       CAST(w.date - max(CASE WHEN precipitation > 0 THEN w.date END)
                     OVER (PARTITION BY w.cell_x, w.cell_y ORDER BY w.date) AS INTEGER) AS days_since_rain
FROM w LEFT JOIN wind USING (date, cell_x, cell_y)
"""
