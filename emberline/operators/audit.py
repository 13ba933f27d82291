"""Join accounting: how many rows and keys each side brings and how many meet.

Both sides are reduced to one row per key with a partial aggregate before
anything is shuffled, so the audit moves per-key counts, never the rows
themselves, and a key holding a large share of a side costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_audit(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows and distinct keys of each side, keys found on both sides,
    and the rows an inner equi-join on ``keys`` returns. Keys with a null part
    never match, as in the join itself."""
    lk = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("__l"))
    rk = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("__r"))
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    both = lk.join(rk, keys, "full")
    matched = complete & F.col("__l").isNotNull() & F.col("__r").isNotNull()
    return both.agg(
        F.coalesce(F.sum("__l"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum("__r"), F.lit(0)).cast("long").alias("right_rows"),
        F.count("__l").alias("left_keys"),
        F.count("__r").alias("right_keys"),
        F.count_if(matched).alias("matched_keys"),
        F.coalesce(F.sum(F.when(matched, F.col("__l") * F.col("__r"))), F.lit(0)).cast("long")
        .alias("result_rows"))
