"""Backfill a streaming job from historical data.

Data is replayed in rounds, one per ``wave`` partition. The job starts and stops for each round,
so a long backfill runs in bounded steps that each resume from the checkpoint.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.scaling.ordering import quantile_bucket
from tripgrid.scaling.workspace import new_work_folder
from tripgrid.sources.archive import restore_files
from tripgrid.sources.folder import Folder
from tripgrid.streaming.ingest import CsvIngest
from tripgrid.streaming.job import MAX_BATCH_BYTES, StreamJob

MIN_REPLAY_ROUNDS = 3
ROWS_PER_REPLAY_ROUND = 10_000_000_000


def replay_rows(
    job: StreamJob, df: DataFrame, arrival_col: str | None = None
) -> DataFrame:
    """Replay ``df`` through a new job and return its result.

    Rounds are ordered by the ``arrival_col`` timestamp. Without it, rows are assigned to rounds by
    hash, so most arrive late.
    """
    num_rounds = max(MIN_REPLAY_ROUNDS, math.ceil(df.count() / ROWS_PER_REPLAY_ROUND))
    if arrival_col:
        round_id = quantile_bucket(df, F.unix_seconds(arrival_col), num_rounds)
    else:
        round_id = F.pmod(F.xxhash64(*df.columns), num_rounds)
    staging_path = new_work_folder(job.spark, "waiting")
    df.withColumn("wave", round_id).write.partitionBy("wave").parquet(staging_path)
    # Files within a round are unordered, so they must form a single batch when order matters.
    return _run_replay_rounds(
        job, staging_path, None if arrival_col else MAX_BATCH_BYTES
    )


def replay_files(job: CsvIngest, lines: DataFrame, num_rounds: int = 2) -> DataFrame:
    """Replay archived files through a new ingest job and return the ingested trips."""
    staging_path = new_work_folder(job.spark, "waiting")
    restore_files(
        lines, staging_path, wave=quantile_bucket(lines, F.col("file_id"), num_rounds)
    )
    return _run_replay_rounds(job, staging_path, MAX_BATCH_BYTES)


def _run_replay_rounds(
    job: StreamJob, staging_path: str, max_batch_bytes: int | None
) -> DataFrame:
    landing_folder = Folder(job.spark, new_work_folder(job.spark, "landing"))
    round_folders = Folder(job.spark, staging_path).names()
    for name in sorted(round_folders, key=lambda name: int(name.removeprefix("wave="))):
        landing_folder.move_in(f"{staging_path}/{name}", name)
        job.catch_up(landing_folder.path, max_batch_bytes)
    return job.result()
