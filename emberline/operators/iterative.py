"""Iterative imputation: rounds of predicting each gappy column from the others.

Every column starts from its mean. In each round, columns are visited from
the fewest gaps to the most; a small random forest is fitted on the rows where
the column was originally known, with the current values of all other
columns as features, and it replaces the originally missing cells. Rounds
stop after ``rounds`` or once the largest change of any imputed cell falls
under ``tol`` times the largest absolute known value.

Each fit is a distributed ``RandomForestRegressor`` over the whole table;
only the forest (bounded by ``trees`` and ``max_depth``) reaches the driver.
Each column step is cached with the feature vectors that the next fit reads
several times. The table is rewritten once per column and round, so it holds
little else: what is not imputed stays packed in one column. Each round is
materialised by ``materialize`` (a reliable checkpoint in jobs), so lineage
stays one round long.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def impute_iterative(df: DataFrame, cols: list[str], rounds: int = 10, trees: int = 10,
                     max_depth: int = 8, tol: float = 1e-3, seed: int = 42,
                     materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``df`` with gaps in ``cols`` filled by rounds of random-forest predictions.

    Columns without any known value stay null and are not used as features.
    Other columns of ``df`` pass through unchanged.
    """
    stats = df.agg(F.count(F.lit(1)).alias("__n"),
                   *[F.count(F.col(c)).alias(f"k_{c}") for c in cols],
                   *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                   F.greatest(*[F.max(F.abs(F.col(c).cast("double"))) for c in cols], F.lit(0.0))
                   .alias("__scale")).first()
    n = stats["__n"]
    usable = [c for c in cols if stats[f"k_{c}"] > 0]
    gappy = sorted((c for c in usable if stats[f"k_{c}"] < n), key=lambda c: (n - stats[f"k_{c}"], cols.index(c)))
    if not gappy or len(usable) < 2:
        return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(stats[f"m_{c}"]))
                               for c in usable}) if gappy else df
    threshold = tol * (stats["__scale"] or 0.0)
    keep = materialize or (lambda d: d.cache())
    rest = [c for c in df.columns if c not in usable]

    def with_features(table: DataFrame, i: int) -> DataFrame:
        """``table`` with the features that predict the ``i``-th gappy column, counted in a circle."""
        target = gappy[i % len(gappy)]
        return VectorAssembler(inputCols=[c for c in usable if c != target], outputCol="__x").transform(table)

    cur = keep(with_features(df.select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(stats[f"m_{c}"])).alias(c) for c in usable],
        F.array(*[F.col(c).isNull() for c in gappy]).alias("__gaps"),
        F.struct(F.lit(0).alias("__none"), *rest).alias("__rest")), 0))
    for r in range(rounds):
        step, change = cur, 0.0
        for i, c in enumerate(gappy):
            gap = F.col("__gaps")[i]
            rf = RandomForestRegressor(featuresCol="__x", labelCol=c, predictionCol="__pred", numTrees=trees,
                                       maxDepth=max_depth, seed=seed + r * len(gappy) + i)
            model = rf.fit(step.where(~gap))
            filled = model.transform(step).select(
                *[F.when(gap, F.col("__pred")).otherwise(F.col(c)).alias(c) if o == c else o for o in usable],
                "__gaps", "__rest", F.col(c).alias("__before"))
            nxt = with_features(filled, i + 1).cache()
            change = max(change, nxt.agg(F.max(F.abs(F.col(c) - F.col("__before")))).first()[0] or 0.0)
            if step is not cur:
                step.unpersist()
            step = nxt
        cur = keep(step.drop("__before"))
        step.unpersist()
        if change < threshold:
            break
    return cur.select(*[F.col(c) if c in usable else F.col(f"__rest.{c}").alias(c) for c in df.columns])
