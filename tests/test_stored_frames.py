from pyspark import TaskContext
from pyspark.sql import functions as F

from emberline.plans import models
from emberline.schema import MEASURES
from emberline.session import store_right_sized


def test_steps_before_a_stored_table_keep_their_tasks(spark):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    stored = store_right_sized(spark.range(0, 80, 1, 8).select(task("id").alias("task")))
    assert stored.rdd.getNumPartitions() == 1
    assert sorted(r["task"] for r in stored.distinct().collect()) == list(range(8))


def test_model_frame_passes_once_over_the_joined_table(spark, monkeypatch):
    passed = spark.sparkContext.accumulator(0)

    def label(i: int) -> int:
        passed.add(1)
        return i % 2

    joined = spark.range(0, 60, 1, 2).select(
        F.date_add(F.lit("2020-06-01").cast("date"), F.col("id").cast("int")).alias("date"),
        F.col("id").alias("cell_x"), F.col("id").alias("cell_y"), F.lit(-120.0).alias("longitude"),
        F.lit(50.0).alias("latitude"), F.lit(1).alias("n_readings"), *[F.col("id").cast("double").alias(m) for m in MEASURES],
        F.udf(label, "int").asNondeterministic()("id").alias("label"))
    monkeypatch.setattr(models, "labelled", lambda *_: joined)
    frame, _ = models.model_frame(spark, "")
    assert {r["split"]: r["count"] for r in frame.groupBy("split").count().collect()} == {
        "train": 36, "validation": 12, "test": 12}
    assert passed.value == 60
