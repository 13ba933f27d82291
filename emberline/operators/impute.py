"""Gap filling: interpolation, same-date means, related sensors, forward and
backward fill, median fill, and the cascade that chains them.

Every step leaves known values unchanged and copies the other columns. Steps
over the global row order use ``ordered.with_neighbours``; steps over a date
or a whole column use a small aggregate joined back on its key, which avoids
shuffling the table itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.exports import SENSOR_FAMILIES
from emberline.operators.ordered import helper_columns, with_neighbours
from emberline.operators.quantiles import median_per_column
from emberline.schema import CELL_DAY_KEY, MEASURES


def _finish(df: DataFrame, fills: dict, columns: list[str]) -> DataFrame:
    out = df.withColumns(fills) if fills else df
    return out.select(*columns)


def interpolate_linear(df: DataFrame, cols: list[str] = MEASURES,
                       order_by: list[str] = CELL_DAY_KEY,
                       partition_by: list[str] | None = None,
                       axis: str = "row") -> DataFrame:
    """Linear interpolation between the nearest known values.

    ``axis='row'`` measures distance in row positions of the order (over the
    whole table when ``partition_by`` is empty); ``axis='time'`` measures it
    in days of the first order column, within each partition. Gaps before the
    first or after the last known value take that value. Columns with no
    known value stay null.
    """
    position = None
    if axis == "time":
        if not partition_by:
            raise ValueError("axis='time' needs partition_by")
        position = F.unix_date(F.col(order_by[0]))
    elif axis != "row":
        raise ValueError(f"unknown axis {axis!r}")
    n = with_neighbours(df, cols, order_by, partition_by=partition_by, position=position)
    pos = F.col("__pos").cast("double")
    fills = {}
    for c in cols:
        p0, v0 = F.col(f"__prev_{c}.p"), F.col(f"__prev_{c}.v")
        p1, v1 = F.col(f"__next_{c}.p"), F.col(f"__next_{c}.v")
        has0, has1 = F.col(f"__prev_{c}").isNotNull(), F.col(f"__next_{c}").isNotNull()
        between = F.when(p1 == p0, v0).otherwise(v0 + (v1 - v0) * (pos - p0) / (p1 - p0))
        fills[c] = F.coalesce(F.col(c).cast("double"),
                              F.when(has0 & has1, between).when(has0, v0).when(has1, v1))
    return _finish(n, fills, df.columns)


def forward_fill(df: DataFrame, cols: list[str] = MEASURES, order_by: list[str] = CELL_DAY_KEY,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Each gap takes the last earlier known value, at any distance."""
    n = with_neighbours(df, cols, order_by, partition_by=partition_by, following=False)
    fills = {c: F.coalesce(F.col(c).cast("double"), F.col(f"__prev_{c}.v")) for c in cols}
    return _finish(n, fills, df.columns)


def backward_fill(df: DataFrame, cols: list[str] = MEASURES, order_by: list[str] = CELL_DAY_KEY,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Each gap takes the next later known value, at any distance."""
    n = with_neighbours(df, cols, order_by, partition_by=partition_by, previous=False)
    fills = {c: F.coalesce(F.col(c).cast("double"), F.col(f"__next_{c}.v")) for c in cols}
    return _finish(n, fills, df.columns)


def fill_same_date(df: DataFrame, cols: list[str] = MEASURES, date: str = "date",
                   min_rows: int = 3, min_known: int = 2) -> DataFrame:
    """Gaps take the mean of the same column over all rows of the same date.

    Only dates with at least ``min_rows`` rows, and only columns with at least
    ``min_known`` values on that date, are filled. Distances play no part.
    The per-date aggregate has one row per date and is joined back.
    """
    per_date = df.groupBy(date).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(c).alias(f"__k{i}") for i, c in enumerate(cols)],
        *[F.avg(c).alias(f"__m{i}") for i, c in enumerate(cols)])
    j = df.join(per_date, date, "left")
    fills = {c: F.coalesce(F.col(c).cast("double"),
                           F.when((F.col("__rows") >= min_rows) & (F.col(f"__k{i}") >= min_known),
                                  F.col(f"__m{i}")))
             for i, c in enumerate(cols)}
    return _finish(j, fills, df.columns)


def family_members(cols: list[str], families: dict[str, list[str]] = SENSOR_FAMILIES) -> dict[str, list[str]]:
    """Columns per family by upper-cased fragment; a column joins its first family."""
    members: dict[str, list[str]] = {f: [] for f in families}
    for c in cols:
        for family, frags in families.items():
            if any(fr in c.upper() for fr in frags):
                members[family].append(c)
                break
    return {f: m for f, m in members.items() if len(m) > 1}


def fill_from_related(df: DataFrame, cols: list[str] = MEASURES,
                      families: dict[str, list[str]] = SENSOR_FAMILIES,
                      relatives: list[str] | None = None) -> DataFrame:
    """Gaps take m_c times the mean of x_r/m_r over the row's known relatives.

    m are column means over the whole table, fixed beforehand by one
    aggregate whose per-column results become literals. Relatives are the other members
    of the column's sensor family with a non-zero mean; only original values
    are used, so the order of filling does not matter. ``relatives`` names the
    columns to look for relatives in (default ``cols``).
    """
    relatives = relatives or cols
    groups = family_members(relatives, families)
    used = sorted({c for m in groups.values() for c in m}, key=relatives.index)
    if not used:
        return df
    row = df.agg(*[F.avg(c).alias(c) for c in used]).first()
    mean = {c: F.lit(row[c]).cast("double") for c in used}
    fills = {}
    for members in groups.values():
        for c in [m for m in members if m in cols]:
            ratios = [F.col(r) / mean[r] for r in members
                      if r != c and row[r] is not None and row[r] != 0]
            known = sum((F.when(x.isNotNull(), 1).otherwise(0) for x in ratios), F.lit(0))
            total = sum((F.coalesce(x, F.lit(0.0)) for x in ratios), F.lit(0.0))
            fills[c] = F.coalesce(F.col(c).cast("double"),
                                  F.when(known > 0, mean[c] * total / known))
    return _finish(df, fills, df.columns)


def fill_median(df: DataFrame, cols: list[str] = MEASURES, fit_on: DataFrame | None = None) -> DataFrame:
    """Gaps take the exact column median (of ``fit_on`` when given, else of ``df``)."""
    source = fit_on if fit_on is not None else df
    med = {r["column_name"]: r["median"] for r in median_per_column(source, cols).collect()}
    fills = {c: F.coalesce(F.col(c).cast("double"), F.lit(med.get(c)).cast("double")) for c in cols}
    return _finish(df, fills, df.columns)


# The gap-filling cascade, in order. Each step takes the table, the columns to fill and all measures.
CASCADE: list[tuple[str, Callable[[DataFrame, list[str], list[str]], DataFrame]]] = [
    ("interpolate_linear", lambda df, gaps, cols: interpolate_linear(df, gaps)),
    ("fill_same_date", lambda df, gaps, cols: fill_same_date(df, gaps)),
    ("fill_from_related", lambda df, gaps, cols: fill_from_related(df, gaps, relatives=cols)),
    ("forward_fill", lambda df, gaps, cols: forward_fill(df, gaps)),
    ("backward_fill", lambda df, gaps, cols: backward_fill(df, gaps)),
    ("fill_median", lambda df, gaps, cols: fill_median(df, gaps)),
]


def fillable(df: DataFrame, cols: list[str]) -> list[str]:
    """The columns that have both gaps and values."""
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(c).alias(c) for c in cols]).first()
    return [c for c in cols if 0 < row[c] < row["__rows"]]


def null_cells(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: the number of null cells over ``cols``."""
    return df.agg(sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0)).alias("nulls"))


def impute_cascade(df: DataFrame, cols: list[str] = MEASURES,
                   materialize: Callable[[DataFrame, int, str], DataFrame] | None = None,
                   steps=CASCADE) -> tuple[DataFrame, list[DataFrame]]:
    """Run every step on the previous result; return the final table and all stages.

    ``materialize(df, step, name)`` may write and reread (or checkpoint) each
    stage so that later steps and the audit do not recompute earlier ones.
    A step fills only columns that have both gaps and values; once there are
    none, the remaining stages are the same table.
    """
    df = df.withColumns({c: F.col(c).cast("double") for c in cols})
    stages = [df if materialize is None else materialize(df, 0, "input")]
    cur = stages[0]
    gaps = fillable(cur, cols)
    for i, (name, step) in enumerate(steps, start=1):
        if gaps:
            out = step(cur, gaps, cols)
            cur = out if materialize is None else materialize(out, i, name)
            gaps = fillable(cur, gaps)
        stages.append(cur)
    return cur, stages


def imputation_audit(stages: list[DataFrame], cols: list[str],
                     names: list[str] | None = None) -> DataFrame:
    """Cells filled per step, as a count and a percent of the input's gaps."""
    names = names or ["input"] + [n for n, _ in CASCADE]
    counts = None
    for i, s in enumerate(stages):
        row = null_cells(s, cols).select(F.lit(i).alias("step"), F.lit(names[i]).alias("step_name"),
                                         F.col("nulls").cast("long").alias("remaining"))
        counts = row if counts is None else counts.unionByName(row)
    from pyspark.sql import Window
    w = Window.orderBy("step")
    before = F.lag("remaining").over(w)
    first = F.first("remaining").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = F.coalesce(before - F.col("remaining"), F.lit(0)).cast("long")
    return counts.select(
        F.col("step").cast("int").alias("step"), "step_name", filled.alias("filled"),
        F.when(first > 0, F.lit(100.0) * filled / first).otherwise(F.lit(0.0)).alias("percent_of_gaps"),
        "remaining")
