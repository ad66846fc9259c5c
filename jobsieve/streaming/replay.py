"""Replay landed tables through a streaming job to simulate incremental arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from jobsieve.folders import Folder
from jobsieve.sources.landed import read_table
from jobsieve.streaming.feeds import StreamJob

# The arrival timestamp column of each table.
ARRIVAL_TIME_COLUMNS = {
    "job_cards": "landed_at",
    "run_events": "ts",
    "apply_attempts": "attempted_at",
}

DEFAULT_NUM_BATCHES = 3


def replay(
    job: StreamJob, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay landed tables through ``job`` in arrival order and return its final result.

    The job is restarted for each batch. An interrupted replay resumes where it left off.
    """
    replay_dir = job.out / "replays" / job.name
    pending_dir = replay_dir / "waiting"
    feed_dir = replay_dir / "arrived"
    for table, columns in job.feeds.items():
        if not (pending_dir / table).exists():
            df = read_table(replay_dir.spark, data_dir, table)
            batch_number = _assign_batch_number(
                df, ARRIVAL_TIME_COLUMNS[table], num_batches
            )
            _write_batches(
                df.select(*columns, batch_number.alias("delivery")), pending_dir / table
            )
        (feed_dir / table).make()

    for batch_number in range(num_batches):
        for partition in (f"{table}/delivery={batch_number}" for table in job.feeds):
            if (pending_dir / partition).exists():
                (pending_dir / partition).publish_as(feed_dir / partition)
        job.start(feed_dir.path).awaitTermination()
    return job.result()


def _assign_batch_number(df: DataFrame, time: str, num_batches: int) -> Column:
    """Assign rows to similarly sized, ordered batches using approximate quantiles of ``time``."""
    quantiles = [(n + 1) / num_batches for n in range(num_batches)]
    bounds = (
        df.agg(percentile_approx(time, quantiles).cast("array<string>")).first()[0]
        or []
    )
    exceeded = [
        (col(time) > lit(bound).cast("timestamp_ntz")).cast("int") for bound in bounds
    ]
    return sum(exceeded, lit(0))


def _write_batches(df: DataFrame, folder: Folder) -> None:
    """Write one partition per batch. Empty input gets an empty partition so the job still runs."""
    with folder.publishing() as staging:
        df.write.partitionBy("delivery").parquet(staging.path)
        df.drop("delivery").limit(0).write.parquet(
            (staging / "delivery=0").path, mode="ignore"
        )
