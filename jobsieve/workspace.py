"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, outlives the executors that computed it, and gives the planner
true sizes to choose joins by.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from jobsieve.folders import Folder

_scratch_name = ContextVar("scratch_name", default=f"jobsieve-scratch-{uuid4().hex}")


def _shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        # In local mode, use the session's temp directory, which is deleted when the session stops.
        sc.setCheckpointDir(f"{SparkFiles.getRootDirectory()}/checkpoints")
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return ``out_dir`` if given, otherwise a unique output path under the shared directory."""
    if out_dir:
        return Folder(spark, str(out_dir))
    return _shared_folder(spark) / f"jobsieve-out-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> Folder:
    """Return the current scratch directory for intermediate tables and files."""
    return _shared_folder(spark) / _scratch_name.get()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for the block's intermediate tables and delete it on exit.

    DataFrames created in the block may depend on those tables, so write results before it exits.
    """
    name = f"jobsieve-scratch-{uuid4().hex}"
    fs, scratch_path = (_shared_folder(spark) / name).hadoop()
    token = _scratch_name.set(name)
    try:
        yield
    finally:
        _scratch_name.reset(token)
        fs.delete(scratch_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    table_dir = scratch_folder(spark) / uuid4().hex
    rows.write.parquet(table_dir.path)
    return spark.read.schema(rows.schema).parquet(table_dir.path)


class BucketSpec(NamedTuple):
    """The hash partitioning produced by ``repartition(number, key)``."""

    number: int
    key: str


def materialize_bucketed(rows: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
    """Like `materialize`, but bucketed so the scan satisfies ``bucket_spec`` without a shuffle."""
    spark = rows.sparkSession
    table_name = f"jobsieve_{uuid4().hex}"
    table_dir = scratch_folder(spark) / table_name
    rows.write.bucketBy(*bucket_spec).saveAsTable(
        table_name, "parquet", path=table_dir.path
    )
    try:
        return spark.table(table_name)
    finally:
        # Scans only get bucket metadata from the catalog. Dropping the table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).limit(0)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be collected by the next action on the returned DataFrame."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    rows, observation = observe_metrics(rows, rows_written=count("*"))
    return materialize(rows), observation.get["rows_written"]
