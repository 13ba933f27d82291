"""Feature preparation: labels, class balance, target transform, splits, folds,
ANOVA screening, feature selection, scaling and principal components.

Per-class and per-column statistics are small aggregates; only they reach
the driver. Row assignment (splits, folds) uses exact ranks computed block by
block, so split sizes are exact without gathering a class into one task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.moments import corrected_skewness
from emberline.operators.ordered import hash_rank
from emberline.operators.quantiles import unpivot


def binary_label(col: str, threshold: float) -> Column:
    """1 when the value is at least ``threshold``, 0 below it, null when missing."""
    c = F.col(col)
    return F.when(c.isNotNull(), (c >= F.lit(threshold)).cast("int"))


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    return {r[label]: r["count"] for r in
            df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}


def class_distribution(df: DataFrame, label: str = "label", rare_share: float = 0.10) -> DataFrame:
    """Count and percent per class; a warning flag when the smaller class is rare."""
    from pyspark.sql import Window
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    every = Window.partitionBy()  # over the class-count table: one row per class
    n, smallest, k = F.sum("count").over(every), F.min("count").over(every), F.count(F.lit(1)).over(every)
    warn = (k < 2) | (smallest < F.lit(rare_share) * n)
    return (counts.withColumn("n", n)
            .select(F.col(label).cast("int").alias("label"), "count",
                    (F.lit(100.0) * F.col("count") / F.col("n")).alias("percent"),
                    warn.alias("minority_warning"))
            .orderBy("label"))


def class_weights(df: DataFrame, label: str = "label", rare_share: float = 0.20) -> DataFrame:
    """Balanced weights n/(2 n_c), and n_0/n_1 on class 1 for boosting, when the
    smaller class is under ``rare_share`` of rows; otherwise weight 1."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    rare = len(counts) == 2 and min(counts.values()) < rare_share * n
    rows = []
    for c in sorted(counts):
        w = n / (2.0 * counts[c]) if rare else 1.0
        bw = (counts.get(0, 0) / counts[1] if (rare and c == 1) else 1.0)
        rows.append((int(c), int(counts[c]), float(w), float(bw)))
    return df.sparkSession.createDataFrame(rows, "label int, count bigint, weight double, boost_weight double")


def with_weight(df: DataFrame, weights: DataFrame, label: str = "label", col: str = "weight",
                out: str = "weight") -> DataFrame:
    """Attach a per-class weight column (a lookup expression, no join)."""
    w = {r["label"]: r[col] for r in weights.collect()}
    expr = F.create_map(*[x for k, v in w.items() for x in (F.lit(k), F.lit(float(v)))])
    return df.withColumn(out, F.coalesce(expr[F.col(label)], F.lit(1.0)))


def skewed_target_transform(df: DataFrame, target: str, limit: float = 1.0,
                            keys: list[str] = ("date", "cell_x", "cell_y")) -> DataFrame:
    """``target`` column: log1p of ``target`` when its skewness G1 exceeds ``limit``."""
    t = F.col(target).cast("double")
    st = df.agg(F.skewness(t).alias("g1"), F.count(t).alias("n"), F.var_pop(t).alias("m2"))
    st = st.select(F.coalesce(corrected_skewness(F.col("g1"), F.col("n"), F.col("m2")),
                              F.lit(0.0)).alias("skew")).first()
    skew = float(st["skew"])
    transformed = skew > limit
    out = F.log1p(t) if transformed else t
    return df.select(*keys, target, out.alias("target"), F.lit(transformed).alias("transformed"),
                     F.lit(skew).alias("skew"))


def invert_target(col: Column | str, transformed: bool = True) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.expm1(c) if transformed else c


def largest_remainder(total: int, weights: dict) -> dict:
    """Split ``total`` in proportion to ``weights``: floors, then leftovers to the
    largest fractional parts (ties to the smaller key)."""
    s = sum(weights.values())
    if s == 0:
        return {k: 0 for k in weights}
    exact = {k: total * v / s for k, v in weights.items()}
    out = {k: int(math.floor(x)) for k, x in exact.items()}
    left = total - sum(out.values())
    for k in sorted(weights, key=lambda k: (-(exact[k] - out[k]), k))[:left]:
        out[k] += 1
    return out


def split_quotas(counts: dict, test_share: float = 0.2, val_share: float = 0.25) -> dict:
    """Rows per (split, class): test ceil(0.2 n), validation ceil(0.25 m) of the rest."""
    n = sum(counts.values())
    test = largest_remainder(math.ceil(test_share * n), counts)
    rest = {k: counts[k] - test[k] for k in counts}
    val = largest_remainder(math.ceil(val_share * sum(rest.values())), rest)
    train = {k: rest[k] - val[k] for k in counts}
    return {"test": test, "validation": val, "train": train}


def split_dataset(df: DataFrame, keys: list[str], label: str | None = "label", seed: int = 42,
                  test_share: float = 0.2, val_share: float = 0.25) -> DataFrame:
    """Add ``split`` (train, validation, test), stratified by ``label`` when given.

    Within each class, rows are ranked in a seeded hash order and cut at the
    class quotas; the result depends only on seed, keys and labels.
    """
    part = [label] if label else []
    if label:
        counts = class_counts(df, label)
    else:
        counts = {0: df.count()}
    q = split_quotas(counts, test_share, val_share)
    ranked = hash_rank(df, keys, seed, part)
    cls = F.col(label) if label else F.lit(0)

    def quota(split: str) -> Column:
        m = F.create_map(*[x for k, v in q[split].items() for x in (F.lit(k), F.lit(v))])
        return m[cls]
    r = F.col("__rank")
    split = (F.when(r < quota("test"), F.lit("test"))
             .when(r < quota("test") + quota("validation"), F.lit("validation"))
             .otherwise(F.lit("train")))
    return ranked.withColumn("split", split).drop("__rank")


def assign_folds(df: DataFrame, keys: list[str], k: int = 5, label: str | None = "label",
                 seed: int = 42) -> DataFrame:
    """Add ``fold`` 0..k-1, dealt round-robin in a seeded hash order within each
    class, continuing across classes, so class and total fold sizes differ by
    at most one."""
    part = [label] if label else []
    counts = class_counts(df, label) if label else {0: 1}
    start, acc = {}, 0
    for c in sorted(counts):
        start[c] = acc
        acc += counts[c]
    ranked = hash_rank(df, keys, seed, part)
    cls = F.col(label) if label else F.lit(0)
    offset = F.create_map(*[x for c, s in start.items() for x in (F.lit(c), F.lit(s))])[cls]
    return ranked.withColumn("fold", ((offset + F.col("__rank")) % k).cast("int")).drop("__rank")


def f_upper_tail(spark: SparkSession, f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution, from the incomplete beta function of Spark's maths library."""
    return spark._jvm.org.apache.commons.math3.special.Beta.regularizedBeta(d2 / (d2 + d1 * f), d2 / 2, d1 / 2)


def anova_scores(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """One-way ANOVA F and p-value of each feature across the classes of ``label``.

    Per (feature, class): count, mean and within-class sum of squares, from
    one grouped aggregate of the unpivoted table; then one row per feature,
    whose p-value is found on the driver.
    """
    long = unpivot(df.where(F.col(label).isNotNull()), features, keep=[label]).where(F.col("value").isNotNull())
    per = long.groupBy("column_name", label).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("ssw"))
    tot = per.groupBy("column_name").agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.sum("ssw").alias("ssw"))
    j = per.join(tot.select("column_name", "grand"), "column_name")
    ssb = j.groupBy("column_name").agg(F.sum(F.col("n") * F.pow(F.col("mean") - F.col("grand"), 2)).alias("ssb"))
    s = tot.join(ssb, "column_name")
    ok = (F.col("k") >= 2) & (F.col("N") > F.col("k")) & (F.col("ssw") > 0)
    fval = F.when(ok, (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("N") - F.col("k"))))
    scored = s.select("column_name", fval.alias("f_score"), (F.col("k") - 1).cast("double").alias("d1"),
                      (F.col("N") - F.col("k")).cast("double").alias("d2"), F.col("N").alias("n"))
    found = {r["column_name"]: r for r in scored.collect()}
    rows = []
    for c in features:
        r = found.get(c)
        f = r and r["f_score"]
        rows.append((c, f, None if f is None else f_upper_tail(df.sparkSession, f, r["d1"], r["d2"]), r["n"] if r else 0))
    return df.sparkSession.createDataFrame(rows, "feature string, f_score double, p_value double, n long")


def select_k_best(scores: DataFrame, k: int | None = None, cap: int = 40) -> DataFrame:
    """The k highest F scores (ties to the earlier feature), in original order.

    ``k`` defaults to min(cap, features with a score).
    """
    from pyspark.sql import Window
    rows = scores.collect()
    order = {r["feature"]: i + 1 for i, r in enumerate(rows)}
    valid = [r for r in rows if r["f_score"] is not None]
    k = min(cap, len(valid)) if k is None else min(k, len(valid))
    best = sorted(valid, key=lambda r: (-r["f_score"], order[r["feature"]]))[:k]
    out = [(r["feature"], float(r["f_score"]), i + 1, order[r["feature"]]) for i, r in enumerate(best)]
    out.sort(key=lambda t: t[3])
    return scores.sparkSession.createDataFrame(out, "feature string, f_score double, rank int, position int")


def cumulative_importance(importances: DataFrame, share: float = 0.8, minimum: int = 5,
                          feature: str = "feature", importance: str = "importance",
                          position: str = "position") -> DataFrame:
    """Most important features until their running share first exceeds ``share``
    (that feature included), and at least ``minimum`` of them."""
    from pyspark.sql import Window
    w = Window.orderBy(F.desc(importance), F.col(position))
    total = importances.agg(F.sum(importance)).first()[0] or 0.0
    ranked = importances.select(
        F.col(feature).alias("feature"), F.col(importance).cast("double").alias("importance"),
        F.row_number().over(w).cast("int").alias("rank"))
    run = F.sum("importance").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    share_col = (run / F.lit(total)) if total else F.lit(0.0)
    with_share = ranked.withColumn("cumulative_share", share_col)
    before = F.lag("cumulative_share", 1, 0.0).over(Window.orderBy("rank"))
    keep = (F.col("rank") <= minimum) | (before <= share)
    return (with_share.withColumn("__keep", keep).where("__keep")
            .select("feature", "rank", "importance", "cumulative_share").orderBy("rank"))


def standardize_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population-std scale (1 for constants) per column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    out = {}
    for c in cols:
        m, s = r[f"m_{c}"], r[f"s_{c}"]
        out[c] = (m, s if (s is not None and s > 0) else 1.0)
    return out


def standardize(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """(x - mean) / scale with statistics from ``fit_on`` (default ``df``)."""
    st = standardize_stats(fit_on if fit_on is not None else df, cols)
    return df.withColumns({c: (F.col(c) - F.lit(st[c][0])) / F.lit(st[c][1]) if st[c][0] is not None
                           else F.lit(None).cast("double") for c in cols})


def principal_components(df: DataFrame, cols: list[str], k: int = 2):
    """Top-k unit eigenvectors and all eigenvalues of the population covariance.

    The covariance matrix comes from one aggregate of pairwise ``covar_pop``;
    only that p x p matrix reaches the driver. Each component is signed so
    its largest-magnitude loading is positive.
    """
    p = len(cols)
    aggs = [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    r = df.agg(*aggs).first()
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = []
    for i in range(k):
        v = vecs[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    return comps, vals


def project(df: DataFrame, cols: list[str], components, names: list[str]) -> DataFrame:
    """Scores as JVM-side linear combinations of the columns."""
    return df.withColumns({n: sum((F.col(c) * F.lit(float(w)) for c, w in zip(cols, comp)), F.lit(0.0))
                           for n, comp in zip(names, components)})


def label_thresholds(df: DataFrame, thresholds: dict[str, float], target: str = "fire_size_ha") -> DataFrame:
    """Per threshold a 0/1 label (1 from the threshold on) and the whole table's class counts on every row.

    ``thresholds`` maps column suffixes to values. The counts come from one pass over ``df``.
    """
    labels = {name: (F.col(target) >= value).cast("int") for name, value in thresholds.items()}
    counts = df.agg(*[F.count(F.when(label == k, 1)).alias(f"{name}:{k}")
                      for name, label in labels.items() for k in (0, 1)]).first()
    for name, label in labels.items():
        df = df.withColumns({f"label_{name}": label, f"negatives_{name}": F.lit(counts[f"{name}:0"]).cast("long"),
                             f"positives_{name}": F.lit(counts[f"{name}:1"]).cast("long")})
    return df
