import random
import statistics

import pytest
from pyspark.sql import functions as F

from emberline.operators.quantiles import median_per_column
from emberline.plans import jobs, tables
from emberline.schema import CELL_DAY_KEY, MEASURES


def test_medians_are_exact_in_a_narrow_range_and_with_a_hot_value(spark):
    rnd = random.Random(3)
    rows = [(rnd.uniform(950, 1050), 7.0 if i % 3 else rnd.gauss(7, 40), float(i) if i < 4 else None, None)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "narrow double, hot double, few double, none double")
    got = {r["column_name"]: r["median"] for r in median_per_column(df, df.columns).collect()}
    assert got == pytest.approx({"narrow": statistics.median(r[0] for r in rows),
                                 "hot": statistics.median(r[1] for r in rows), "few": 1.5})


def test_model_table_is_complete_and_keyed(spark, sf001, tmp_path):
    out = jobs.build_model_table(spark, sf001, out=str(tmp_path / "model-table"))
    joined = tables.joined_weather_fires(spark, sf001)
    assert out.count() == joined.count()
    assert out.select(*CELL_DAY_KEY).distinct().count() == out.count()
    assert {"year", "month", "day_of_year", "season"} <= set(out.columns)
    kept = [c for c in MEASURES if c in out.columns]
    assert kept and "standard_snow" not in out.columns
    counts = out.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in out.columns]).first().asDict()
    assert all(v == 0 for v in counts.values()), counts
