"""Profiling: numeric summaries, distributions, box statistics and counts.

Wide summaries unpivot the table to (column_name, value) so each column is a
group of its own and the work spreads over tasks. Distribution tables
(histogram, density, box statistics) are the numbers behind the charts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.calendar import season_of_date
from emberline.functions.moments import corrected_kurtosis, corrected_skewness
from emberline.operators.quantiles import approximate_percentiles, percentiles, unpivot, value_counts

SUMMARY_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
SUMMARY_COLUMNS = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]


def _exact_summary(long: DataFrame) -> DataFrame:
    """Moments, percentiles and counts per column, all from the counts of its distinct values."""
    group, v, c = ["column_name"], F.col("value"), F.col("c")
    counts = value_counts(long, group)
    known = F.when(v.isNotNull(), c)
    sums = counts.groupBy(*group).agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("count"), F.sum("c").alias("rows"),
        (F.sum(v * c) / F.sum(known)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.count(v).alias("unique_values"), F.coalesce(F.sum(F.when(v == 0, c)), F.lit(0)).alias("zeros"))
    off = v - F.col("mean")
    spread = counts.join(F.broadcast(sums.select(*group, "mean")), group).groupBy(*group).agg(
        *[F.sum(c * F.pow(off, F.lit(k))).alias(f"s{k}") for k in (2, 3, 4)])
    n, s2 = F.col("count"), F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.col("s2"))
    return (sums.join(spread, group).join(percentiles(counts, group, SUMMARY_PERCENTILES), group, "left")
            .withColumns({"std": F.when(n > 1, F.sqrt(s2 / F.nullif(n - 1, F.lit(0)))),
                          "m2": s2 / F.nullif(n, F.lit(0)),
                          "g1": F.when(s2 > 0, F.sqrt(n) * F.col("s3") / F.pow(s2, F.lit(1.5))),
                          "g2": F.when(s2 > 0, n * F.col("s4") / (s2 * s2) - 3)}))


def _sketched_summary(long: DataFrame, accuracy: int, rsd: float) -> DataFrame:
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        approximate_percentiles("value", SUMMARY_PERCENTILES, accuracy).alias("pcts"),
        F.skewness(v).alias("g1"), F.kurtosis(v).alias("g2"), F.var_pop(v).alias("m2"),
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(v, rsd).alias("unique_values"),
        F.count_if(v == 0).alias("zeros"))


def numeric_summary(df: DataFrame, cols: list[str], exact: bool = True,
                    accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """Moments, percentiles, missing share, distinct count and zero share per column.

    ``exact=False`` takes percentiles and distinct counts from bounded sketches
    (``percentile_approx``, HyperLogLog++); all moments stay exact.
    """
    long = unpivot(df, cols)
    agg = _exact_summary(long) if exact else _sketched_summary(long, accuracy, rsd)
    pos = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return agg.select(
        "column_name", "count", "mean", "std", "min",
        *[F.col("pcts")[i].alias(name) for i, name in enumerate(SUMMARY_COLUMNS)],
        "max",
        corrected_skewness(F.col("g1"), F.col("count"), F.col("m2")).alias("skew"),
        corrected_kurtosis(F.col("g2"), F.col("count"), F.col("m2")).alias("kurtosis"),
        (F.lit(100.0) * (F.col("rows") - F.col("count")) / F.col("rows")).alias("missing_percent"),
        F.col("unique_values").cast("long").alias("unique_values"),
        (F.lit(100.0) * F.col("zeros") / F.col("rows")).alias("zeros_percent"),
        pos[F.col("column_name")].alias("__pos"),
    ).orderBy("__pos").drop("__pos")


def histogram(df: DataFrame, col: str, bins: int = 50, series: str | None = None) -> DataFrame:
    """Equal-width bins over [min, max] of ``col``; every bin is listed.

    The maximum falls in the last bin; if all values are equal they all fall
    in bin 0. The bin range comes from one aggregate and the per-bin counts
    from a second, both with map-side partial aggregation.
    """
    x = F.col(col).cast("double")
    rng = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    name = series or col
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "series string, bin int, lower double, upper double, count bigint")
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lower = F.lit(lo) + F.col("bin") * F.lit(width)
    return (all_bins.join(counts, "bin", "left")
            .select(F.lit(name).alias("series"), "bin", lower.alias("lower"),
                    (lower + F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced x, Scott's bandwidth.

    The grid is a fixed number of points, so each data row emits one partial
    sum per point: the work grows linearly with the rows and the per-point
    sums are combined map-side, with no join between data and grid.
    """
    x = F.col(col).cast("double")
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
                F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    spark = df.sparkSession
    h = s * n ** (-0.2) if (s is not None and n) else None
    if not h:
        grid_lo = lo if lo is not None else 0.0
        grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
        return grid.select("point", F.lit(grid_lo).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"))
    a, b = lo - 3 * h, hi + 3 * h
    step = (b - a) / (points - 1)
    grid_x = F.lit(a) + F.col("point").cast("double") * F.lit(step)
    kernel = F.exp(-F.pow((F.col("gx") - F.col("x")) / F.lit(h), 2) / 2) / F.lit(h * math.sqrt(2 * math.pi))
    rows = (df.where(x.isNotNull()).select(x.alias("x"))
            .select("x", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
            .withColumn("gx", grid_x))
    dens = rows.groupBy("point").agg((F.sum(kernel) / F.lit(n)).alias("density"))
    return dens.select(F.col("point").cast("int").alias("point"), grid_x.alias("x"),
                       "density").orderBy("point")


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of ``col`` per group ``by``.

    Whiskers are the most extreme values within 1.5 IQR of the quartiles.
    Everything comes from the counts of distinct values per group.
    """
    values = df.select(by, F.col(col).cast("double").alias("value")).where("value is not null")
    counts = value_counts(values, [by])
    q = percentiles(counts, [by], [0.25, 0.5, 0.75]).select(
        F.col(by).alias("__by"), *[F.col("pcts")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    v, c = F.col("value"), F.col("c")
    inside = v.between(F.col("q1") - reach, F.col("q3") + reach)
    return (counts.join(q, F.col(by).eqNullSafe(F.col("__by"))).groupBy(by)
            .agg(F.sum(c).alias("n"), *[F.first(x).alias(x) for x in ("q1", "median", "q3")],
                 F.min(F.when(inside, v)).alias("lower_whisker"), F.max(F.when(inside, v)).alias("upper_whisker"),
                 F.coalesce(F.sum(F.when(~inside, c)), F.lit(0)).alias("n_outliers")))


def yearly_stats(df: DataFrame, col: str, date: str = "date") -> DataFrame:
    """Mean, median, sum and count of ``col`` per calendar year."""
    undated = F.lit(-1_000_000)  # rows without a date are a group too, and joins skip null keys
    values = df.select(F.coalesce(F.year(date), undated).cast("int").alias("year"), F.col(col).cast("double").alias("value"))
    counts = value_counts(values, ["year"])
    median = percentiles(counts, ["year"], [0.5]).select(F.col("year").alias("__year"), F.col("pcts")[0].alias("median"))
    v, c = F.col("value"), F.col("c")
    sums = counts.groupBy("year").agg(F.sum(v * c).alias("sum"),
                                      F.coalesce(F.sum(F.when(v.isNotNull(), c)), F.lit(0)).alias("count"))
    return (sums.join(median, F.col("year") == F.col("__year"), "left")
            .select(F.nullif("year", undated).alias("year"), (F.col("sum") / F.nullif("count", F.lit(0))).alias("mean"), "median", "sum", "count")
            .orderBy("year"))


def location_frequency(df: DataFrame, cell_x: str = "cell_x", cell_y: str = "cell_y",
                       cells_per_degree: int = 10) -> DataFrame:
    """Rows per cell, most frequent first (rows are fire days, not fires)."""
    return (df.groupBy(cell_x, cell_y).agg(F.count(F.lit(1)).alias("fire_days"))
            .select(cell_x, cell_y, (F.col(cell_x) / cells_per_degree).alias("longitude"),
                    (F.col(cell_y) / cells_per_degree).alias("latitude"), "fire_days")
            .orderBy(F.desc("fire_days"), cell_x, cell_y))


def monthly_counts(df: DataFrame, date: str = "date") -> DataFrame:
    """Rows per calendar month, years pooled."""
    return (df.groupBy(F.month(date).cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("fire_days")).orderBy("month"))


def seasonal_counts(df: DataFrame, date: str = "date") -> DataFrame:
    """Rows per season, years pooled."""
    return (df.groupBy(season_of_date(date).alias("season"))
            .agg(F.count(F.lit(1)).alias("fire_days")).orderBy("season"))


def ranked(df: DataFrame, score: str, k: int, ascending: bool = False,
           tie: list[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``score`` with a 1-based rank, ties broken by ``tie``."""
    order = [F.col(score).asc() if ascending else F.col(score).desc()] + [F.col(t) for t in tie]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
