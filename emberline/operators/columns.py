"""Column screening: coverage, emptiness, near-constant columns, schema facts.

Every statistic is computed by one aggregate over the table and returned as a
long DataFrame with one row per column, built by ``inline`` on the single
aggregate row; nothing is collected unless a caller needs the column list to
build a projection.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

log = logging.getLogger(__name__)


def _long_stats(df: DataFrame, cols: list[str], stats: dict) -> DataFrame:
    """One row per column of ``cols`` with 1-based position and the given stats.

    ``stats`` maps an output name to a function from column name to an
    aggregate expression.
    """
    pos = {c: i + 1 for i, c in enumerate(df.columns)}
    aggs = []
    for i, c in enumerate(cols):
        for name, fn in stats.items():
            aggs.append(fn(c).alias(f"s{i}_{name}"))
    aggs.append(F.count(F.lit(1)).alias("rows"))
    one = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(pos[c]).alias("position"),
                 *[F.col(f"s{i}_{name}").alias(name) for name in stats])
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*entries)), "rows")


def coverage(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Position, non-null count, null count and row count per column."""
    cols = cols or df.columns
    out = _long_stats(df, cols, {"non_null": lambda c: F.count(F.col(c))})
    return out.withColumn("nulls", F.col("rows") - F.col("non_null"))


def non_empty_columns(df: DataFrame) -> DataFrame:
    """Columns holding at least one non-null value, with their position."""
    return (coverage(df).where(F.col("non_null") > 0)
            .select("column_name", F.col("position").cast("int").alias("position")))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without its all-null columns (one aggregate job, then a projection)."""
    keep = [r["column_name"] for r in non_empty_columns(df).orderBy("position").collect()]
    return df.select(*keep)


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, simple type name and non-null count per column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cov = coverage(df)
    type_expr = F.create_map(*[x for n, t in types.items() for x in (F.lit(n), F.lit(t))])
    return cov.select(F.col("position").cast("int").alias("position"), "column_name",
                      type_expr[F.col("column_name")].alias("spark_type"),
                      "non_null", "rows")


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and percent for columns with gaps, most missing first."""
    cov = coverage(df)
    return (cov.where(F.col("nulls") > 0)
            .select("column_name", F.col("nulls").alias("total"),
                    (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("percent"),
                    "position")
            .orderBy(F.desc("total"), "position")
            .drop("position"))


def numeric_columns(df: DataFrame, exclude: list[str] | tuple = ()) -> list[str]:
    """Names of numeric columns in schema order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def key_columns(df: DataFrame, max_missing_percent: float = 30.0,
                exclude: tuple = ("date", "cell_x", "cell_y", "longitude", "latitude")) -> DataFrame:
    """Numeric columns strictly under ``max_missing_percent`` missing."""
    cols = numeric_columns(df, exclude)
    cov = coverage(df, cols)
    pct = F.lit(100.0) * F.col("nulls") / F.col("rows")
    return (cov.select("column_name", F.col("position").cast("int").alias("position"),
                       pct.alias("missing_percent"))
            .where(F.col("missing_percent") < max_missing_percent))


def near_constant_columns(df: DataFrame, cols: list[str], share: float = 0.99) -> DataFrame:
    """Share of the commonest value per column; ``dropped`` when it exceeds ``share``.

    Values are counted per (column, value) with a partial aggregate, so a
    value covering most rows is reduced map-side. All-null columns are kept.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])))
    counts = (pairs.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").count()
              .groupBy("column_name")
              .agg(F.max("count").alias("top"), F.sum("count").alias("non_null_v")))
    cov = coverage(df, cols).select("column_name", "position", "non_null")
    top_share = F.when(F.col("non_null") > 0, F.col("top") / F.col("non_null"))
    return (cov.join(counts, "column_name", "left")
            .select("column_name", "non_null", top_share.alias("top_share"),
                    F.coalesce(top_share > share, F.lit(False)).alias("dropped"), "position")
            .orderBy("position").drop("position"))


def select_existing(df: DataFrame, wanted: list[str], keep_first: list[str] = (),
                    keep_last: list[str] = ()) -> tuple[DataFrame, list[str]]:
    """Keep ``wanted`` columns that exist, in list order; return the absent names.

    Names match exactly, so ``DEW_POINT`` and ``dew_point`` are different.
    """
    present = [c for c in wanted if c in df.columns]
    absent = [c for c in wanted if c not in df.columns]
    if absent:
        log.warning("columns not found and skipped: %s", ", ".join(absent))
    return df.select(*keep_first, *present, *keep_last), absent


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop named columns; naming an absent column is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*cols)
