"""Exact order statistics of long (group, value) tables, at any size.

Wide tables are first unpivoted to one row per (column, value), so each
column is its own group. Values are counted first, so a value that fills a
third of the rows costs one row from then on. Each group's value order is cut
into blocks of about equally many distinct values, and running counts are
summed block by block: no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.ordered import running_sums
from emberline.session import cut_lineage

#: Blocks that a group's value order is cut into.
BLOCKS = 256


def unpivot(df: DataFrame, cols: list[str], name: str = "column_name",
            value: str = "value", keep: list[str] = ()) -> DataFrame:
    """One row per input row and column: (keep..., name, value as double)."""
    entries = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols]
    return df.select(*keep, F.inline(F.array(*entries)))


def approximate_percentiles(value: str, probs: list[float], accuracy: int = 10000) -> Column:
    """Array of percentiles of ``value`` from a bounded sketch per group,
    with a rank error of at most n/accuracy."""
    return F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)


def value_counts(long: DataFrame, group: list[str], value: str = "value") -> DataFrame:
    """(group..., value, c): rows per distinct value, stored once for several passes."""
    return cut_lineage(long.groupBy(*group, value).agg(F.count(F.lit(1)).alias("c")))


def block_bounds(values: DataFrame, group: list[str], value: str = "value") -> DataFrame:
    """(group..., bounds): values that cut each group into ``BLOCKS`` parts of similar size.

    They come from a sketch, so two runs may differ; collecting them (255
    numbers a group) makes every later pass see the same ones.
    """
    cuts = [i / BLOCKS for i in range(1, BLOCKS)]
    bounds = (values.where(F.col(value).isNotNull()).groupBy(*group)
              .agg(F.array_distinct(approximate_percentiles(value, cuts, 4 * BLOCKS)).alias("bounds")))
    return values.sparkSession.createDataFrame(bounds.collect(), bounds.schema)


def running_counts(counts: DataFrame, group: list[str], bounds: DataFrame, value: str = "value",
                   bounds_group: list[str] | None = None) -> DataFrame:
    """Add ``upto``: how many of the group's rows have this value or a smaller one.

    ``bounds`` is matched on ``bounds_group`` (default ``group``).
    """
    block = F.size(F.filter("bounds", lambda b: b < F.col(value)))
    placed = counts.join(F.broadcast(bounds), bounds_group or group).withColumn("__part", block).drop("bounds")
    return (running_sums(placed, [F.col(value)], {"c": F.col("c")}, F.col("__part"), partition_by=group)
            .drop("__part").withColumnRenamed("__cum_c", "upto"))


def percentiles(counts: DataFrame, group: list[str], probs: list[float], value: str = "value") -> DataFrame:
    """(group..., pcts): exact percentiles of each group's non-null values.

    ``counts`` is the result of ``value_counts``. Percentile q interpolates
    linearly between the order statistics around position q * (n - 1).
    """
    known = counts.where(F.col(value).isNotNull())
    sizes = known.groupBy(*group).agg(F.sum("c").alias("__n"))
    ranked = running_counts(known, group, block_bounds(known, group, value), value).join(sizes, group)
    picks = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("__n") - 1)
        for name, at in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            here = (F.col("upto") > at) & (F.col("upto") - F.col("c") <= at)
            picks.append(F.max(F.when(here, F.col(value))).alias(f"__{name}{i}"))
    found = ranked.groupBy(*group).agg(F.first("__n").alias("__n"), *picks)
    out = []
    for i, p in enumerate(probs):
        place, lo, hi = F.lit(float(p)) * (F.col("__n") - 1), F.col(f"__lo{i}"), F.col(f"__hi{i}")
        out.append(F.when(lo == hi, lo).otherwise((F.ceil(place) - place) * lo + (place - F.floor(place)) * hi))
    return found.select(*group, F.array(*out).alias("pcts"))


def median_per_column(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, median) of each column's non-null values; columns without any are absent."""
    counts = value_counts(unpivot(df, cols).where(F.col("value").isNotNull()), ["column_name"])
    return percentiles(counts, ["column_name"], [0.5]).select("column_name", F.col("pcts")[0].alias("median"))
