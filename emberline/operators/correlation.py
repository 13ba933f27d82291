"""Spearman rank correlation with pairwise-complete rows.

Each pair of columns is ranked on the rows where both are known, so the ranks
of one column depend on its partner's gaps. Rows are expanded to one entry
per (pair, row) with both values known. Ranks come from counts, not from a
window over a whole pair: each distinct value is counted per pair (a partial
aggregate, so a value repeated in a third of the rows costs one row), running
counts along the value order are summed block by block
(``quantiles.running_counts``), and a value's average rank is its running count
minus (tie count - 1) / 2. Pearson correlation of the ranks needs each pair of
values only once, with its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.quantiles import block_bounds, running_counts, unpivot
from emberline.session import cut_lineage


def _value_ranks(counts: DataFrame, column: str, value: str, bounds: DataFrame, out: str) -> DataFrame:
    """(column_a, column_b, value, out): the average rank of each distinct value in its pair."""
    key = ["column_a", "column_b"]
    own = counts.groupBy(*key, value).agg(F.sum("c").alias("c"))
    ranked = running_counts(own, key, bounds.withColumnRenamed("column_name", column), value, [column])
    return ranked.select(*key, value, (F.col("upto") - (F.col("c") - 1) / 2.0).alias(out))


def spearman(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(column_a, column_b, n, rho) for each pair, on pairwise-complete rows.

    rho is null when fewer than two rows remain or either side is constant.
    """
    entries = [
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
               F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                        F.col(a).cast("double").alias("va"), F.col(b).cast("double").alias("vb")))
        for a, b in pairs
    ]
    long = df.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    key = ["column_a", "column_b"]
    counts = cut_lineage(long.groupBy(*key, "va", "vb").agg(F.count(F.lit(1)).alias("c")))
    bounds = block_bounds(unpivot(df, sorted({c for pair in pairs for c in pair})), ["column_name"])
    ranked = (counts.join(_value_ranks(counts, "column_a", "va", bounds, "ra"), [*key, "va"])
              .join(_value_ranks(counts, "column_b", "vb", bounds, "rb"), [*key, "vb"]))
    # Average ranks have the mean (n + 1) / 2, whatever the ties.
    sizes = counts.groupBy(*key).agg(F.sum("c").alias("n"))
    c, da, db = F.col("c"), F.col("ra") - (F.col("n") + 1) / 2, F.col("rb") - (F.col("n") + 1) / 2
    agg = ranked.join(F.broadcast(sizes), key).groupBy(*key).agg(
        F.first("n").alias("n"), F.sum(c * da * db).alias("cov"),
        F.sum(c * da * da).alias("var_a"), F.sum(c * db * db).alias("var_b"))
    rho = F.when((F.col("n") >= 2) & (F.col("var_a") > 0) & (F.col("var_b") > 0),
                 F.col("cov") / F.sqrt(F.col("var_a") * F.col("var_b")))
    found = agg.select(*key, "n", rho.alias("rho"))
    # Pairs with no complete row still get a row, with n = 0.
    spark = df.sparkSession
    all_pairs = spark.createDataFrame(pairs, "column_a string, column_b string")
    order = F.create_map(*[x for i, (a, b) in enumerate(pairs) for x in (F.lit(f"{a}\u0000{b}"), F.lit(i))])
    return (all_pairs.join(found, key, "left")
            .select(*key, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "rho",
                    order[F.concat_ws("\u0000", "column_a", "column_b")].alias("__o"))
            .orderBy("__o").drop("__o"))


def all_pairs(cols: list[str]) -> list[tuple[str, str]]:
    """Unordered pairs, the first column earlier in ``cols``."""
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def target_pairs(features: list[str], target: str) -> list[tuple[str, str]]:
    return [(f, target) for f in features]
