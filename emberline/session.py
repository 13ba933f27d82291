"""Session helpers: shared scratch space and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables put them below this folder, which every
    executor can reach. The setting is required: a machine-local folder would
    lose data when an executor goes away.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared folder for one run."""
    return f"{shared_dir(spark)}/emberline/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame with a short plan.

    Uses a reliable checkpoint in the shared folder, so a lost executor does
    not force recomputation from the raw inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_right_sized(df: DataFrame, rows_per_partition: int = 20_000) -> DataFrame:
    """``df``, stored as by ``cut_lineage``, with about ``rows_per_partition`` rows per partition.

    Iterative learners run one job per iteration, and each job pays a fixed
    cost per task; a small training table spread over many partitions spends
    its time on scheduling. Large tables keep one partition per
    ``rows_per_partition`` rows, so parallelism still grows with the data.

    Partitions are put together as the stored rows are read: the joins and
    aggregates that lead to ``df`` run once, in as many tasks as they need.
    """
    import math
    stored = cut_lineage(df)
    parts = max(1, math.ceil(stored.count() / rows_per_partition))
    return stored.coalesce(parts) if parts < stored.rdd.getNumPartitions() else stored
