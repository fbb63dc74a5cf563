"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, and use it as the checkpoint directory if none is set.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tripgrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tripgrid/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_together(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently so that stragglers don't leave cores idle.

    The jobs inherit the caller's job group and scheduler pool. A failure is raised only after all
    jobs have finished.
    """
    spark = dfs[0].sparkSession
    shared_folder(spark)
    with ThreadPoolExecutor(len(dfs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(df.checkpoint)) for df in dfs
        ]
    return [future.result() for future in futures]


def written_copy(rows: DataFrame) -> DataFrame:
    """Round-trip ``rows`` through Parquet in the shared directory to refresh size statistics.

    A checkpoint retains its plan's size estimate. An iterative self-join squares that estimate on
    every iteration, until multiplying the huge estimates dominates planning time.
    """
    path = new_work_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    checkpointed_df = checkpoint(rows.observe(observation, *metric_exprs))
    return checkpointed_df, observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_and_measure(rows, row_count=F.count("*"))
    return checkpointed_df, metrics["row_count"]
