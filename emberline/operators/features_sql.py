"""Reference SQL (DuckDB) for the feature-preparation reports."""

from emberline.operators.gridding_sql import JOINED_SQL
from emberline.schema import MEASURES

# Fire days per size class (1 when at least 0.01 ha), their share, and a warning
# on every row when the smaller class is under a tenth of the rows.
CLASS_DISTRIBUTION_SQL = f"""
WITH c AS (
  SELECT CAST(CASE WHEN fire_size_ha >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS label, count(*) AS count
  FROM ({JOINED_SQL}) j
  WHERE fire_size_ha IS NOT NULL
  GROUP BY 1)
SELECT label, count, 100.0 * count / sum(count) OVER () AS percent,
       (count(*) OVER () < 2 OR min(count) OVER () < 0.10 * sum(count) OVER ()) AS minority_warning
FROM c
"""

# Balancing weights per class when the smaller of two classes is under a fifth
# of the rows: n / (2 n_c), and n_0 / n_1 on class 1 for boosting; else 1.
CLASS_WEIGHTS_SQL = f"""
WITH c AS (
  SELECT CAST(CASE WHEN fire_size_ha >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS label, count(*) AS count
  FROM ({JOINED_SQL}) j
  WHERE fire_size_ha IS NOT NULL
  GROUP BY 1),
t AS (
  SELECT *, sum(count) OVER () AS n, min(count) OVER () AS m, count(*) OVER () AS k,
         max(CASE WHEN label = 0 THEN count END) OVER () AS n0
  FROM c)
SELECT label, count,
       CASE WHEN k = 2 AND m < 0.2 * n THEN CAST(n AS DOUBLE) / (2.0 * count) ELSE 1.0 END AS weight,
       CASE WHEN k = 2 AND m < 0.2 * n AND label = 1 THEN CAST(n0 AS DOUBLE) / count ELSE 1.0 END AS boost_weight
FROM t
"""

# Fire size with its bias-corrected skewness G1 (0 below three values or when
# constant); log1p of it as the target when G1 exceeds 1.
SKEWED_TARGET_TRANSFORM_SQL = f"""
WITH j AS ({JOINED_SQL}),
s AS (
  SELECT COALESCE(CASE WHEN count(fire_size_ha) < 3 THEN NULL WHEN var_pop(fire_size_ha) = 0 THEN 0.0
                       ELSE skewness(fire_size_ha) END, 0.0) AS skew
  FROM j)
SELECT date, cell_x, cell_y, fire_size_ha,
       CASE WHEN skew > 1 THEN ln(1 + fire_size_ha) ELSE fire_size_ha END AS target,
       skew > 1 AS transformed, skew
FROM j, s
"""

# Each measure standardised over all rows: (x - mean) / population std, with a
# scale of 1 for constant columns; all-null columns stay null.
_MEASURE_STATS = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MEASURES)
_MEASURE_SCALED = ",\n       ".join(
    f"({c} - s.m_{c}) / CASE WHEN s.s_{c} > 0 THEN s.s_{c} ELSE 1.0 END AS {c}" for c in MEASURES)
STANDARDIZE_SQL = f"""
WITH j AS ({JOINED_SQL}),
s AS (SELECT {_MEASURE_STATS} FROM j)
SELECT date, cell_x, cell_y,
       {_MEASURE_SCALED}
FROM j, s
"""
