"""What sets fire days apart from ordinary days of the same place and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.history import HISTORY
from emberline.schema import MEASURES


def contrast_fire_days(days: DataFrame, features: list[str] = (*MEASURES, *HISTORY)) -> DataFrame:
    """Per feature: how fire days differ from the fire-free days of the same cell and calendar month.

    ``days`` is the detection table. A fire day counts for a feature that is
    known on it and on at least one of its controls. ``effect`` is the mean
    difference in units of the differences' spread; it is null below two fire
    days or without any spread. Controls are averaged per cell and month
    before fire days meet them, so no day is paired with another.
    """
    place = ["cell_x", "cell_y", "month"]
    usual = days.where("fire = 0").groupBy(*place).agg(*[F.avg(c).alias(f"usual_{c}") for c in features])
    fires = days.where("fire = 1").select(*place, *features).join(usual, place)
    figures, rows = [], []
    for c in features:
        value, control = F.col(c), F.col(f"usual_{c}")
        apart = value - control
        apart = F.when(F.abs(apart) < 1e-9, 0.0).otherwise(apart)
        known = apart.isNotNull()
        spread = F.stddev_samp(apart)
        figures.append(F.struct(
            F.lit(c).alias("feature"), F.count(apart).alias("fire_days"), F.avg(F.when(known, value)).alias("mean_fire"),
            F.avg(F.when(known, control)).alias("mean_control"), F.avg(apart).alias("mean_difference"),
            F.avg(F.when(known, (apart > 0).cast("double"))).alias("share_higher"),
            F.when(spread >= 1e-9, F.avg(apart) / spread).alias("effect")).alias(c))
        rows.append(F.col(c))
    return fires.agg(*figures).select(F.inline(F.array(*rows)))
