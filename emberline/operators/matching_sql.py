"""DuckDB statements of the matches between fires and weather, used to test the Spark jobs."""

from emberline.operators.gridding_sql import CELL_DAY_FIRES_SQL, CELL_DAY_WEATHER_SQL
from emberline.operators.history_sql import WEATHER_HISTORY_SQL
from emberline.schema import MEASURES

# The usable fires, before they are snapped to the grid.
_USABLE_FIRES = CELL_DAY_FIRES_SQL.split("SELECT date, cell_x, cell_y, cell_x / 10.0")[0].replace(
    "SELECT date, CAST(round_even", "SELECT fire_id, longitude, latitude, date, CAST(round_even", 1)

MATCH_FIRES_TO_WEATHER_SQL = f"""
{_USABLE_FIRES}, w AS ({CELL_DAY_WEATHER_SQL}),
near AS (
  SELECT ok.fire_id, w.cell_x AS weather_cell_x, w.cell_y AS weather_cell_y, {", ".join(MEASURES)},
         round(2 * 6371 * asin(sqrt(pow(sin(radians(w.latitude - ok.latitude) / 2), 2) + cos(radians(w.latitude))
               * cos(radians(ok.latitude)) * pow(sin(radians(w.longitude - ok.longitude) / 2), 2))), 3) AS distance_km
  FROM ok JOIN w ON ok.date = w.date AND abs(w.latitude - ok.latitude) < 1),
best AS (SELECT * FROM near WHERE distance_km <= 50
         QUALIFY row_number() OVER (PARTITION BY fire_id ORDER BY distance_km, weather_cell_x, weather_cell_y) = 1)
SELECT ok.fire_id, ok.date, ok.longitude, ok.latitude, ok.fire_size_ha, weather_cell_x, weather_cell_y, distance_km,
       {", ".join(MEASURES)}
FROM ok LEFT JOIN best USING (fire_id)
"""

DETECTION_TABLE_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL}), h AS ({WEATHER_HISTORY_SQL}), f AS ({CELL_DAY_FIRES_SQL})
SELECT w.*, h.temp_range, h.wind_u, h.wind_v, h.precip_30d, h.days_since_rain, year(w.date) AS year, month(w.date) AS month,
       dayofyear(w.date) AS day_of_year, CASE WHEN f.n_fires IS NULL THEN 0 ELSE 1 END AS fire,
       coalesce(f.n_fires, 0) AS n_fires, coalesce(f.fire_size_ha, 0) AS fire_size_ha,
       (SELECT min(n.date) FROM f n WHERE n.cell_x = w.cell_x AND n.cell_y = w.cell_y AND n.date >= w.date) - w.date
         AS days_to_next_fire
FROM w JOIN h USING (date, cell_x, cell_y) LEFT JOIN f USING (date, cell_x, cell_y)
"""

_FEATURES = [*MEASURES, "temp_range", "wind_u", "wind_v", "precip_30d", "days_since_rain"]


def _contrast(feature: str) -> str:
    return f"""
SELECT '{feature}' AS feature, count(*) AS fire_days, avg(v) AS mean_fire, avg(usual) AS mean_control, avg(d) AS mean_difference,
       avg(CASE WHEN d > 0 THEN 1.0 ELSE 0.0 END) AS share_higher,
       CASE WHEN stddev_samp(d) >= 1e-9 THEN avg(d) / stddev_samp(d) END AS effect
FROM (SELECT v, usual, CASE WHEN abs(v - usual) < 1e-9 THEN 0 ELSE v - usual END AS d FROM (
  SELECT f.{feature} AS v, (SELECT avg(c.{feature}) FROM days c WHERE c.fire = 0 AND c.cell_x = f.cell_x
                            AND c.cell_y = f.cell_y AND c.month = f.month) AS usual
  FROM days f WHERE f.fire = 1) WHERE v IS NOT NULL AND usual IS NOT NULL)"""


# Fire days against the fire-free days of the same cell and calendar month.
CONTRAST_FIRE_DAYS_SQL = f"WITH days AS MATERIALIZED ({DETECTION_TABLE_SQL})" + " UNION ALL ".join(map(_contrast, _FEATURES))
