"""DuckDB statements of the gap-filling steps over the cell-day weather table."""

from emberline.operators.gridding_sql import CELL_DAY_WEATHER_SQL
from emberline.operators.impute import family_members
from emberline.schema import MEASURES

_KEYS = "date, cell_x, cell_y, longitude, latitude, n_readings"


def _interp(c: str, pos: str, part: str) -> str:
    over_prev = f"OVER ({part} ORDER BY {pos} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    over_next = f"OVER ({part} ORDER BY {pos} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    p0 = f"max(CASE WHEN {c} IS NOT NULL THEN {pos} END) {over_prev}"
    v0 = f"last_value({c} IGNORE NULLS) {over_prev}"
    p1 = f"min(CASE WHEN {c} IS NOT NULL THEN {pos} END) {over_next}"
    v1 = f"first_value({c} IGNORE NULLS) {over_next}"
    return (f"COALESCE({c}, CASE WHEN ({p0}) IS NOT NULL AND ({p1}) IS NOT NULL THEN "
            f"CASE WHEN ({p1}) = ({p0}) THEN {v0} ELSE "
            f"({v0}) + (({v1}) - ({v0})) * ({pos} - ({p0})) / (({p1}) - ({p0})) END "
            f"ELSE COALESCE({v0}, {v1}) END) AS {c}")


# Linear interpolation over row position in (date, cell_x, cell_y) order.
INTERPOLATE_LINEAR_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL}),
o AS (SELECT *, CAST(row_number() OVER (ORDER BY date, cell_x, cell_y) - 1 AS DOUBLE) AS pos FROM w)
SELECT {_KEYS}, {", ".join(_interp(c, "pos", "") for c in MEASURES)} FROM o
"""

# Linear interpolation in days within each cell.
INTERPOLATE_PER_CELL_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL}),
o AS (SELECT *, CAST(date - DATE '1970-01-01' AS DOUBLE) AS pos FROM w)
SELECT {_KEYS}, {", ".join(_interp(c, "pos", "PARTITION BY cell_x, cell_y") for c in MEASURES)} FROM o
"""

# Last earlier known value in (date, cell_x, cell_y) order.
FORWARD_FILL_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL})
SELECT {_KEYS}, {", ".join(f"COALESCE({c}, last_value({c} IGNORE NULLS) OVER (ORDER BY date, cell_x, cell_y ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {c}" for c in MEASURES)}
FROM w
"""

# Next later known value in (date, cell_x, cell_y) order.
BACKWARD_FILL_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL})
SELECT {_KEYS}, {", ".join(f"COALESCE({c}, first_value({c} IGNORE NULLS) OVER (ORDER BY date, cell_x, cell_y ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}" for c in MEASURES)}
FROM w
"""

# Same-date mean where the date has at least 3 rows and 2 known values.
FILL_SAME_DATE_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL})
SELECT {_KEYS}, {", ".join(f"COALESCE({c}, CASE WHEN count(*) OVER (PARTITION BY date) >= 3 AND count({c}) OVER (PARTITION BY date) >= 2 THEN avg({c}) OVER (PARTITION BY date) END) AS {c}" for c in MEASURES)}
FROM w
"""

# Column median of known values.
FILL_MEDIAN_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL}),
m AS (SELECT {", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in MEASURES)} FROM w)
SELECT {_KEYS}, {", ".join(f"COALESCE({c}, m_{c}) AS {c}" for c in MEASURES)}
FROM w, m
"""


def _related(c: str, members: list[str]) -> str:
    rel = [r for r in members if r != c]
    ratio = [f"CASE WHEN mean_{r} <> 0 THEN {r} / mean_{r} END" for r in rel]
    known = " + ".join(f"(CASE WHEN ({x}) IS NOT NULL THEN 1 ELSE 0 END)" for x in ratio)
    total = " + ".join(f"COALESCE({x}, 0)" for x in ratio)
    return f"COALESCE({c}, CASE WHEN ({known}) > 0 THEN mean_{c} * ({total}) / ({known}) END) AS {c}"


_FAMILIES = family_members(MEASURES)
_IN_FAMILY = {c: m for m in _FAMILIES.values() for c in m}

# Fill from related sensors scaled by the ratio of column means.
FILL_FROM_RELATED_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL}),
m AS (SELECT {", ".join(f"avg({c}) AS mean_{c}" for c in _IN_FAMILY)} FROM w)
SELECT {_KEYS}, {", ".join(_related(c, _IN_FAMILY[c]) if c in _IN_FAMILY else c for c in MEASURES)}
FROM w, m
"""

# Each gap filled with the mean of its cell's five nearest days that have the value, the earlier first if equally near.
IMPUTE_NEAREST_DAYS_SQL = f"""
WITH w AS ({CELL_DAY_WEATHER_SQL}),
long AS (UNPIVOT w ON {", ".join(MEASURES)} INTO NAME measure VALUE v),
gap AS (SELECT date, cell_x, cell_y, m.measure FROM w CROSS JOIN (SELECT unnest({MEASURES}) AS measure) m
        ANTI JOIN long USING (date, cell_x, cell_y, measure)),
near AS (SELECT gap.*, long.v FROM gap JOIN long USING (cell_x, cell_y, measure)
         QUALIFY row_number() OVER (PARTITION BY gap.date, cell_x, cell_y, measure
                                    ORDER BY abs(long.date - gap.date), long.date) <= 5),
filled AS (PIVOT (SELECT date, cell_x, cell_y, measure, avg(v) AS v FROM near GROUP BY ALL)
           ON measure IN ({", ".join(f"'{m}'" for m in MEASURES)}) USING any_value(v))
SELECT w.date, w.cell_x, w.cell_y, w.longitude, w.latitude, w.n_readings,
       {", ".join(f"coalesce(w.{m}, filled.{m}) AS {m}" for m in MEASURES)}
FROM w LEFT JOIN filled USING (date, cell_x, cell_y)
"""


# The cell-day weather table with every tenth value hidden.
_HIDDEN = ", ".join(f"CASE WHEN (date - DATE '1970-01-01' + cell_x + cell_y + {k}) % 10 <> 0 THEN {m} END AS {m}"
                    for k, m in enumerate(MEASURES, start=1))
_HIDDEN_WEATHER_SQL = f"SELECT {_KEYS}, {_HIDDEN} FROM ({CELL_DAY_WEATHER_SQL})"


def _errors(method: str, filling: str) -> str:
    parts = []
    for k, m in enumerate(MEASURES, start=1):
        hidden = f"(w.date - DATE '1970-01-01' + w.cell_x + w.cell_y + {k}) % 10 = 0 AND w.{m} IS NOT NULL"
        apart = f"CASE WHEN abs(f.{m} - w.{m}) < 1e-9 THEN 0 ELSE abs(f.{m} - w.{m}) END"
        parts.append(f"SELECT '{method}' AS method, '{m}' AS measure, count(*) AS hidden, count(f.{m}) AS filled, "
                     f"avg({apart}) AS mae, sqrt(avg(pow({apart}, 2))) AS rmse "
                     f"FROM w JOIN f USING (date, cell_x, cell_y) WHERE {hidden}")
    return (f"SELECT * FROM (WITH w AS ({CELL_DAY_WEATHER_SQL}), "
            f"f AS MATERIALIZED ({filling.replace(CELL_DAY_WEATHER_SQL, _HIDDEN_WEATHER_SQL)}) {' UNION ALL '.join(parts)})")


# Errors of every method over values hidden from it.
COMPARE_GAP_FILLERS_SQL = " UNION ALL ".join(_errors(method, filling) for method, filling in {
    "interpolate_linear": INTERPOLATE_LINEAR_SQL, "interpolate_linear_per_cell": INTERPOLATE_PER_CELL_SQL,
    "impute_nearest_days": IMPUTE_NEAREST_DAYS_SQL, "fill_same_date": FILL_SAME_DATE_SQL,
    "fill_from_related": FILL_FROM_RELATED_SQL, "forward_fill": FORWARD_FILL_SQL, "backward_fill": BACKWARD_FILL_SQL,
    "fill_median": FILL_MEDIAN_SQL}.items())
