"""Choosing a gap-filling method: hide known values, restore them, and measure the error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators import impute
from emberline.operators.nearest_days import impute_nearest_days
from emberline.schema import CELL_DAY_KEY, MEASURES

#: Every method that fills the cell-day weather table, by name.
FILLERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "interpolate_linear": lambda w: impute.interpolate_linear(w, MEASURES),
    "interpolate_linear_per_cell": lambda w: impute.interpolate_linear(w, MEASURES, order_by=["date"],
                                                                       partition_by=["cell_x", "cell_y"], axis="time"),
    "impute_nearest_days": impute_nearest_days,
    "fill_same_date": lambda w: impute.fill_same_date(w, MEASURES),
    "fill_from_related": lambda w: impute.fill_from_related(w, MEASURES),
    "forward_fill": lambda w: impute.forward_fill(w, MEASURES, CELL_DAY_KEY),
    "backward_fill": lambda w: impute.backward_fill(w, MEASURES, CELL_DAY_KEY),
    "fill_median": lambda w: impute.fill_median(w, MEASURES),
}


def hide_values(weather: DataFrame, every: int = 10) -> DataFrame:
    """Set about one in ``every`` known values to null and keep it in ``hidden_<measure>``.

    The choice depends on date, cell and measure only, so it is the same in every run.
    """
    place = F.unix_date("date") + F.col("cell_x") + F.col("cell_y")
    hidden = {m: F.pmod(place + k, F.lit(every)) == 0 for k, m in enumerate(MEASURES, start=1)}
    return weather.withColumns({f"hidden_{m}": F.when(h, F.col(m)) for m, h in hidden.items()}) \
        .withColumns({m: F.when(~h, F.col(m)) for m, h in hidden.items()})


def filling_errors(filled: DataFrame, method: str) -> DataFrame:
    """Per measure: values hidden, how many of them are filled, and the mean absolute and root mean squared error."""
    figures = []
    for m in MEASURES:
        apart = F.abs(F.col(m) - F.col(f"hidden_{m}"))
        apart = F.when(apart < 1e-9, 0.0).otherwise(apart)
        figures += [F.count(f"hidden_{m}").alias(f"{m}_hidden"), F.count(apart).alias(f"{m}_filled"),
                    F.avg(apart).alias(f"{m}_mae"), F.sqrt(F.avg(apart * apart)).alias(f"{m}_rmse")]
    rows = [F.struct(F.lit(method).alias("method"), F.lit(m).alias("measure"),
                     *[F.col(f"{m}_{c}").alias(c) for c in ("hidden", "filled", "mae", "rmse")]) for m in MEASURES]
    return filled.agg(*figures).select(F.inline(F.array(*rows)))


def compare_gap_fillers(hidden: DataFrame) -> DataFrame:
    """Errors of every method over the table that :func:`hide_values` returns; store it first, as each method reads it."""
    out = None
    for method, fill in FILLERS.items():
        errors = filling_errors(fill(hidden), method)
        out = errors if out is None else out.unionByName(errors)
    return out
