"""emberline: Spark-native wildfire and weather analytics.

Raw station readings and fire reports are snapped to a 0.1 degree daily grid,
gaps are filled, the two sources are joined per cell-day, profiled, and used to
train, tune, evaluate and explain classification and regression models. Every
step is a DataFrame-to-DataFrame function or a ``pyspark.ml`` stage, so the
work runs on the cluster and scales with the data.

Subpackages:

* ``sources``   -- readers for the raw tables and CSV exports, writers.
* ``functions`` -- column expressions: number parsing, grid snapping, dates,
  seasons, bias-corrected moments.
* ``operators`` -- gridding, joins, column screening, gap filling, profiling,
  feature preparation, evaluation, keyed merges.
* ``ml``        -- model training, tuning, scoring and explanation.
* ``streaming`` -- incremental cell-day and keyed-merge jobs.
* ``plans``     -- whole jobs composed from the above.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so pandas UDFs defined here run
    on executors that do not have the package installed."""
    try:
        import sys

        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:  # pyspark missing or too old: the package must then be installed
        pass


_ship_by_value()
