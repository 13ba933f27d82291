"""DuckDB statements of the profiling results over the joined table."""

from emberline.operators.correlation import all_pairs
from emberline.operators.gridding_sql import JOINED_SQL
from emberline.schema import JOINED_COLUMNS, MEASURES, TARGET

_SEASON = ("CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring' "
           "WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END")

# Cells ranked by fire days.
LOCATION_FREQUENCY_SQL = f"""
SELECT cell_x, cell_y, cell_x / 10.0 AS longitude, cell_y / 10.0 AS latitude, count(*) AS fire_days
FROM ({JOINED_SQL}) j GROUP BY cell_x, cell_y ORDER BY fire_days DESC, cell_x, cell_y
"""

# Fire days per calendar month.
MONTHLY_FIRE_COUNTS_SQL = f"""
SELECT CAST(month(date) AS INTEGER) AS month, count(*) AS fire_days
FROM ({JOINED_SQL}) j GROUP BY 1 ORDER BY 1
"""

# Fire days per season.
SEASONAL_FIRE_COUNTS_SQL = f"""
SELECT {_SEASON} AS season, count(*) AS fire_days FROM ({JOINED_SQL}) j GROUP BY 1 ORDER BY 1
"""

# Fire size per year: mean, median, sum and count.
YEARLY_FIRE_STATS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, avg(fire_size_ha) AS mean,
       quantile_cont(fire_size_ha, 0.5) AS median, sum(fire_size_ha) AS sum,
       count(fire_size_ha) AS count
FROM ({JOINED_SQL}) j GROUP BY 1 ORDER BY 1
"""

# Box statistics of fire size per season.
BOX_STATS_BY_SEASON_SQL = f"""
WITH j AS (SELECT {_SEASON} AS season, fire_size_ha AS v FROM ({JOINED_SQL}) x WHERE fire_size_ha IS NOT NULL),
q AS (SELECT season, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM j GROUP BY season),
w AS (SELECT q.season, min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
             max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker
      FROM j JOIN q USING (season) GROUP BY q.season)
SELECT q.season, q.n, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM j WHERE j.season = q.season AND (v < lower_whisker OR v > upper_whisker)) AS n_outliers
FROM q JOIN w USING (season)
"""

_SUMMARY_COLS = ["longitude", "latitude", "n_readings"] + MEASURES + [TARGET, "n_fires"]


def _summary(c: str, i: int) -> str:
    x = f"CAST({c} AS DOUBLE)"
    pct = ", ".join(f"quantile_cont({x}, {p}) AS p{int(round(p * 100)):02d}"
                    for p in [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])
    return f"""SELECT {i} AS pos, '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean,
  stddev_samp({x}) AS std, min({x}) AS min, {pct}, max({x}) AS max,
  CASE WHEN count({x}) < 3 THEN NULL WHEN var_pop({x}) = 0 THEN 0.0 ELSE skewness({x}) END AS skew,
  CASE WHEN count({x}) < 4 THEN NULL WHEN var_pop({x}) = 0 THEN 0.0 ELSE kurtosis({x}) END AS kurtosis,
  100.0 * (count(*) - count({x})) / count(*) AS missing_percent,
  count(DISTINCT {x}) AS unique_values,
  100.0 * count(CASE WHEN {x} = 0 THEN 1 END) / count(*) AS zeros_percent
FROM j"""


# Numeric summary of the joined table's numeric columns.
NUMERIC_SUMMARY_SQL = f"""
WITH j AS ({JOINED_SQL})
SELECT column_name, count, mean, std, min, p01, p05, p25, p50, p75, p95, p99, max, skew, kurtosis,
       missing_percent, unique_values, zeros_percent
FROM ({" UNION ALL ".join(_summary(c, i) for i, c in enumerate(_SUMMARY_COLS))}) s ORDER BY pos
"""


def _spearman(pairs, keep_order: bool = False) -> str:
    parts = " UNION ALL ".join(
        f"SELECT {i} AS o, '{a}' AS column_a, '{b}' AS column_b, CAST({a} AS DOUBLE) AS va, "
        f"CAST({b} AS DOUBLE) AS vb FROM j WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for i, (a, b) in enumerate(pairs))
    names = " UNION ALL ".join(f"SELECT {i} AS o, '{a}' AS column_a, '{b}' AS column_b"
                               for i, (a, b) in enumerate(pairs))
    return f"""
WITH j AS ({JOINED_SQL}),
p AS ({parts}),
r AS (SELECT o, column_a, column_b,
        rank() OVER (PARTITION BY o ORDER BY va) + (count(*) OVER (PARTITION BY o, va) - 1) / 2.0 AS ra,
        rank() OVER (PARTITION BY o ORDER BY vb) + (count(*) OVER (PARTITION BY o, vb) - 1) / 2.0 AS rb
      FROM p),
g AS (SELECT o, count(*) AS n, corr(ra, rb) AS r, var_pop(ra) AS xa, var_pop(rb) AS xb FROM r GROUP BY o)
SELECT {"a.o, " if keep_order else ""}a.column_a, a.column_b, CAST(COALESCE(g.n, 0) AS BIGINT) AS n,
       CASE WHEN g.n >= 2 AND xa > 0 AND xb > 0 THEN g.r END AS rho
FROM ({names}) a LEFT JOIN g USING (o) ORDER BY a.o
"""


# Spearman correlation of every pair of measures and fire size.
SPEARMAN_MATRIX_SQL = _spearman(all_pairs(MEASURES + [TARGET]))

TARGET_FEATURES = [c for c in JOINED_COLUMNS if c not in ("date", "cell_x", "cell_y", TARGET)]

# Ten most positive and ten most negative Spearman correlates of fire size.
TARGET_CORRELATIONS_SQL = f"""
WITH s AS ({_spearman([(f, TARGET) for f in TARGET_FEATURES], keep_order=True)}),
f AS (SELECT column_a AS column_name, rho, o AS pos FROM s WHERE rho IS NOT NULL)
SELECT * FROM (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY rho DESC, pos) AS INTEGER) AS rank, column_name, rho FROM f)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY rho ASC, pos) AS INTEGER) AS rank, column_name, rho FROM f)
WHERE rank <= 10
"""


def _hist(series: str, expr: str) -> str:
    return f"""
SELECT '{series}' AS series, CAST(b AS INTEGER) AS bin, lo + b * (hi - lo) / 50.0 AS lower,
       lo + b * (hi - lo) / 50.0 + (hi - lo) / 50.0 AS upper,
       (SELECT count(*) FROM j WHERE {expr} IS NOT NULL AND
          CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor(({expr} - lo) / ((hi - lo) / 50.0)) AS BIGINT), 49) END = b) AS count
FROM (SELECT min({expr}) AS lo, max({expr}) AS hi FROM j), range(50) r(b)"""


# Equal-width histograms of raw and log1p fire size.
FIRE_SIZE_HISTOGRAM_SQL = f"""
WITH j AS ({JOINED_SQL})
{_hist("raw", "fire_size_ha")}
UNION ALL
{_hist("log1p", "ln(1 + fire_size_ha)")}
"""

# Gaussian kernel density of log1p fire size with Scott's bandwidth.
FIRE_SIZE_DENSITY_SQL = f"""
WITH x AS (SELECT ln(1 + fire_size_ha) AS x FROM ({JOINED_SQL}) j WHERE fire_size_ha IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM x),
g AS (SELECT CAST(p AS INTEGER) AS point, lo - 3 * h + p * ((hi + 3 * h) - (lo - 3 * h)) / 199.0 AS gx, h, n
      FROM s, range(200) r(p))
SELECT point, gx AS x, sum(exp(-pow((gx - x.x) / h, 2) / 2) / (h * sqrt(2 * pi()))) / max(n) AS density
FROM g, x GROUP BY point, gx ORDER BY point
"""
