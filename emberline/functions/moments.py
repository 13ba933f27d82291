"""Bias-corrected sample moments.

Spark's ``skewness`` and ``kurtosis`` are population values (g1, g2). The
corrected forms G1 and G2 below match the sample estimators that statistics
packages report. A constant column has G1 = G2 = 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def corrected_skewness(g1: Column, n: Column, m2: Column) -> Column:
    """G1 from Spark's population skewness; null below 3 values, 0 if constant."""
    n = n.cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def corrected_kurtosis(g2: Column, n: Column, m2: Column) -> Column:
    """G2 (excess) from Spark's population excess kurtosis; null below 4 values."""
    n = n.cast("double")
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))
