"""Nearest known neighbours along a global row order, without one partition.

A window over the whole table (``Window.orderBy`` with no partition) moves
every row into a single task. Here the order is cut into blocks that are
contiguous in it -- by default one block per value of the first order column
-- and windows run inside blocks. Each block is summarised by its row count
and its first and last known value per column; a scan over that summary
(one row per block, not per row) gives every block its global row offset and
the values carried in from earlier and later blocks, including across blocks
with no known value at all. The summary is joined back; it is small, and
adaptive execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"
_BLOCK = "__block"


def _known(c: str, pos: Column) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(pos.alias("p"), F.col(c).cast("double").alias("v")))


def with_neighbours(df: DataFrame, cols: list[str], order_by: list[str],
                    partition_by: list[str] | None = None,
                    block_by: Column | None = None,
                    previous: bool = True, following: bool = True,
                    position: Column | None = None) -> DataFrame:
    """Add ``__pos`` and, per column, ``__prev_<c>`` / ``__next_<c>``.

    Each neighbour is a struct (p, v): the position and value of the nearest
    known value at or before (after) the row. With ``partition_by`` the order
    restarts in each partition and positions are row numbers within it, or
    ``position`` when given (such as a day number, for distances in time).
    Without it, positions are global, 0 to n-1, over the order of the whole
    table, computed block by block (``block_by``, default the first order
    column, must not decrease along the order).
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    rev = [F.col(c).desc_nulls_last() for c in order_by]
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        wr = Window.partitionBy(*partition_by).orderBy(*rev)
        pos = position if position is not None else (F.row_number().over(w) - 1)
        out = df.withColumn("__pos", pos.cast("long"))
        return out.withColumns(_neighbour_exprs(cols, F.col("__pos"), w, wr, previous, following))

    block = block_by if block_by is not None else F.col(order_by[0])
    staged = df.withColumn(_BLOCK, block)
    w = Window.partitionBy(_BLOCK).orderBy(*order)
    wr = Window.partitionBy(_BLOCK).orderBy(*rev)
    local = staged.withColumn(_RN, (F.row_number().over(w) - 1).cast("long"))
    local = local.withColumns(_neighbour_exprs(cols, F.col(_RN), w, wr, previous, following))

    # One row per block: size, last and first known (position, value) per column.
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(cols):
        k = _known(c, F.col(_RN))
        if previous:
            aggs.append(F.max(k).alias(f"__last{i}"))
        if following:
            aggs.append(F.min(k).alias(f"__first{i}"))
    summary = local.groupBy(_BLOCK).agg(*aggs)

    # Scan the block summary in order: offsets and carried values.
    sw = Window.orderBy(F.col(_BLOCK).asc_nulls_first())
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long"))
    shift = {}
    for i, _ in enumerate(cols):
        if previous:
            shift[f"__last{i}"] = F.struct((F.col(f"__last{i}.p") + F.col("__offset")).alias("p"),
                                           F.col(f"__last{i}.v").alias("v"))
        if following:
            shift[f"__first{i}"] = F.struct((F.col(f"__first{i}.p") + F.col("__offset")).alias("p"),
                                            F.col(f"__first{i}.v").alias("v"))
    # Null structs stay null: a struct of two nulls is not null, so rebuild with when().
    shift = {k: F.when(F.col(k).isNotNull(), v) for k, v in shift.items()}
    summary = summary.withColumns(shift)
    swr = Window.orderBy(F.col(_BLOCK).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    for i, _ in enumerate(cols):
        if previous:
            carries.append(F.last(f"__last{i}", ignorenulls=True).over(before).alias(f"__cprev{i}"))
        if following:
            carries.append(F.last(f"__first{i}", ignorenulls=True).over(swr).alias(f"__cnext{i}"))
    carry = summary.select(_BLOCK, "__offset", *carries)

    joined = local.join(carry, _BLOCK, "left")
    pos = F.col("__offset") + F.col(_RN)
    fixes = {"__pos": pos}
    for i, c in enumerate(cols):
        def moved(s: str) -> Column:
            return F.when(F.col(s).isNotNull(),
                          F.struct((F.col(f"{s}.p") + F.col("__offset")).alias("p"),
                                   F.col(f"{s}.v").alias("v")))
        if previous:
            fixes[f"__prev_{c}"] = F.coalesce(moved(f"__prev_{c}"), F.col(f"__cprev{i}"))
        if following:
            fixes[f"__next_{c}"] = F.coalesce(moved(f"__next_{c}"), F.col(f"__cnext{i}"))
    out = joined.withColumns(fixes)
    drop = [_BLOCK, _RN, "__offset"] + [f"__cprev{i}" for i in range(len(cols)) if previous] \
        + [f"__cnext{i}" for i in range(len(cols)) if following]
    return out.drop(*drop)


def _neighbour_exprs(cols, pos, w, wr, previous, following) -> dict[str, Column]:
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runr = wr.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {}
    for c in cols:
        k = _known(c, pos)
        if previous:
            out[f"__prev_{c}"] = F.last(k, ignorenulls=True).over(run)
        if following:
            out[f"__next_{c}"] = F.last(k, ignorenulls=True).over(runr)
    return out


def helper_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("__")]


def running_sums(df: DataFrame, order_by: list[Column], sums: dict[str, Column],
                 block: Column, partition_by: list[str] = ()) -> DataFrame:
    """Add inclusive running sums along an order, computed block by block.

    ``block`` must not decrease along ``order_by`` within a partition (for
    example the high bits of a hash that leads the order). Rows are summed
    inside their (partition, block) with a window; a per-block summary,
    scanned within each partition, supplies each block's starting totals.
    The summary has one row per block, so no task ever holds a whole
    partition.
    """
    part = list(partition_by)
    staged = df.withColumn(_BLOCK, block)
    w = Window.partitionBy(*part, _BLOCK).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumns({f"__local_{k}": F.sum(v).over(w) for k, v in sums.items()})
    summary = staged.groupBy(*part, _BLOCK).agg(*[F.sum(v).alias(f"__blk_{k}") for k, v in sums.items()])
    sw = Window.partitionBy(*part).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part, _BLOCK, *[
        F.coalesce(F.sum(f"__blk_{k}").over(sw), F.lit(0)).alias(f"__start_{k}") for k in sums])
    out = local.join(summary, [*part, _BLOCK], "left")
    out = out.withColumns({f"__cum_{k}": F.col(f"__start_{k}") + F.col(f"__local_{k}") for k in sums})
    return out.drop(_BLOCK, *[f"__local_{k}" for k in sums], *[f"__start_{k}" for k in sums])


def hash_rank(df: DataFrame, keys: list[str], seed: int, partition_by: list[str] = (),
              bucket_bits: int = 16) -> DataFrame:
    """Add ``__rank`` (0-based) in a seeded pseudo-random order within each partition.

    The order is (xxhash64(seed, keys), keys), so it depends only on the seed
    and the row keys, never on how the data is partitioned. The hash's high
    bits form the blocks of ``running_sums``.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    staged = df.withColumn("__h", h)
    order = [F.col("__h")] + [F.col(k) for k in keys]
    out = running_sums(staged, order, {"one": F.lit(1)},
                       F.shiftright(F.col("__h"), 64 - bucket_bits), partition_by)
    return out.withColumn("__rank", (F.col("__cum_one") - 1).cast("long")).drop("__cum_one", "__h")
