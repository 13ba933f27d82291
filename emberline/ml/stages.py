"""Pipeline stages learned from training rows only: median imputation
and population-std scaling.

Both are ``pyspark.ml`` Estimators whose fitted statistics (one number per
column) live in a JSON param, so a ``PipelineModel`` holding them saves and
loads like any built-in stage. Transforms are plain column expressions.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.features import standardize_stats
from emberline.operators.quantiles import median_per_column


class _HasStats(Params):
    stats = Param(Params._dummy(), "stats", "fitted per-column statistics as JSON",
                  typeConverter=TypeConverters.toString)

    def get_stats(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))


class MedianImputerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls (and NaN) in each input column with its fitted median.

    A column without any known training value carries no information and
    becomes the constant 0, so feature vectors never hold NaN.
    """

    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        med = self.get_stats()
        return df.withColumns({c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                             F.lit(med.get(c) if med.get(c) is not None else 0.0)
                                             .cast("double"))
                               for c in self.getInputCols()})


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each column's median (exact, by linear interpolation). All-null columns stay null."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        med = {r["column_name"]: r["median"] for r in median_per_column(df, cols).collect()}
        return MedianImputerModel(inputCols=cols, stats=json.dumps({c: med.get(c) for c in cols}))


class PopulationScalerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / scale with the fitted mean and population std (1 if constant);
    a column with no known training value becomes 0."""

    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.get_stats()
        return df.withColumns({c: (F.col(c) - F.lit(st[c][0])) / F.lit(st[c][1]) if st[c][0] is not None
                               else F.lit(0.0) for c in self.getInputCols()})


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns mean and population standard deviation per column."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        st = standardize_stats(df, cols)
        return PopulationScalerModel(inputCols=cols, stats=json.dumps({c: list(v) for c, v in st.items()}))
