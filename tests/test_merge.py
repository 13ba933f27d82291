import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emberline.operators import merge_sql
from emberline.plans import merges, tables
from emberline.sources.tables import fire_reports, station_readings
from emberline.streaming import keyed_tables
from tests.oracle import assert_matches


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_current_fires_match_sql(spark, data_root):
    folder = f"{data_root}/odd"
    assert_matches(merges.upsert_current_fires(spark, folder), folder, merge_sql.UPSERT_CURRENT_FIRES_SQL)


def test_latest_readings_match_sql(spark, sf001):
    assert_matches(merges.upsert_readings_latest(spark, sf001), sf001, merge_sql.UPSERT_READINGS_LATEST_SQL)


def test_batches_in_any_order_and_reruns(spark, data_root):
    reports = fire_reports(spark, f"{data_root}/odd").withColumn("__b", F.abs(F.xxhash64("fire_id", "reported_at")) % 4)
    one = _fresh("one")
    keyed_tables.merge_fire_reports(spark, one, reports.drop("__b"), 0)
    want = sorted(keyed_tables.current_fires(spark, one).collect())
    many = _fresh("many")
    for bid, b in enumerate([3, 1, 0, 2]):
        keyed_tables.merge_fire_reports(spark, many, reports.where(F.col("__b") == b).drop("__b"), bid)
    keyed_tables.merge_fire_reports(spark, many, reports.where(F.col("__b") == 0).drop("__b"), 2)  # rerun
    assert sorted(keyed_tables.current_fires(spark, many).collect()) == want
    compacted = _fresh("compacted")
    keyed_tables.compact_fires(spark, many, compacted)
    assert sorted(keyed_tables.current_fires(spark, compacted).collect()) == want


def test_fresh_checkpoint_on_an_old_table_is_refused(spark, data_root):
    reports = fire_reports(spark, f"{data_root}/odd")
    landing, table, ckpt = _fresh("landing"), _fresh("table"), _fresh("ckpt")

    def run(checkpoint):
        keyed_tables.stream_fire_reports(spark, landing, reports.schema, table, checkpoint).awaitTermination()

    half = F.pmod(F.xxhash64("fire_id", "reported_at"), F.lit(2))
    reports.where(half == 0).write.mode("append").parquet(landing)
    run(ckpt)
    old, once, table = table, _fresh("once"), _fresh("twice")
    keyed_tables.compact_fires(spark, old, once)
    keyed_tables.compact_fires(spark, once, table)  # nothing new to fold
    with pytest.raises(StreamingQueryException, match="resume that query"):
        run(_fresh("other"))
    reports.where((half != 0) | half.isNull()).write.mode("append").parquet(landing)
    run(ckpt)
    whole = _fresh("whole")
    keyed_tables.merge_fire_reports(spark, whole, reports, 0)
    assert sorted(keyed_tables.current_fires(spark, table).collect()) == sorted(
        keyed_tables.current_fires(spark, whole).collect())
