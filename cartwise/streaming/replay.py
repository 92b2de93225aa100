"""Backfilling a streaming job from a stored log."""

from functools import partial

from pyspark.sql import DataFrame

from cartwise.operators.merging import split_into_ranges
from cartwise.session import shuffle_partitions, run_concurrently
from cartwise.sources import folders
from cartwise.sources.sizing import input_bytes
from cartwise.sources.stages import claim_folder
from cartwise.streaming.job import StreamJob

LOG_BYTES_PER_PARTITION = 16 << 20


def replay(
    job: StreamJob, log_df: DataFrame, order_col: str, num_batches: int = 3
) -> DataFrame:
    """Feed all of ``log_df`` to the job, unmodified and in ``order_col`` order; return its result.

    The job stops after each batch and resumes from its checkpoint. An interrupted replay resumes
    at the first batch that is not yet in the input directory, but fails if the log has changed in
    the meantime.
    """
    spark, job.batch_bytes = job.spark, None
    fingerprint = log_df.selectExpr(
        "count(*) AS rows", "sum(decimal(hash(*))) AS checksum"
    ).first()
    claim_folder(
        spark, f"{job.path}/backfill", deliveries=num_batches, **fingerprint.asDict()
    )
    staging_paths = [f"{job.path}/backfill/{i}" for i in range(num_batches)]
    input_paths = [f"{job.inbox}/backfill-{i}" for i in range(num_batches)]
    if not folders.exists(spark, input_paths[0]):
        batches = split_into_ranges(log_df, order_col, num_batches)
        run_concurrently(
            spark,
            *(
                partial(job.write_delivery, *args)
                for args in zip(batches, staging_paths)
            ),
        )
        folders.make_folder(spark, job.inbox)
    for source, target in zip(staging_paths, input_paths):
        if not folders.exists(spark, target):
            folders.move(spark, source, target)
        job.catch_up(_state_partitions(log_df))
    return job.result()


def _state_partitions(log_df: DataFrame) -> int:
    """Size the partition count to the log: state is never coalesced, so idle ones add overhead."""
    spark = log_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_bytes(log_df) // LOG_BYTES_PER_PARTITION,
    )
    return min(num_partitions, shuffle_partitions(spark))
