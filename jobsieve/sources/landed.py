"""Read landed tables from ``<data_dir>/<name>.parquet``, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.folders import Folder
from jobsieve.sources.schemas import SCHEMAS

# Approximate amount of compressed HTML that justifies a separate task.
PARSED_BYTES_PER_TASK = 256 * 1024


class MissingInputError(ValueError):
    """Raised when a landed table or one of its columns is missing."""


def table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of a landed table."""
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from a file are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_location(spark, data_dir, name).path
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with `read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but partitioned for jobs that parse every row.

    A single-file table may have only one row group, which Spark can't split, so it is repartitioned
    across the cores if large enough. A directory of files keeps its input partitions.
    """
    table = read_table(spark, data_dir, name)
    location = table_location(spark, data_dir, name)
    partitions_by_size = (
        location.size() // PARSED_BYTES_PER_TASK if location.is_file() else 0
    )
    num_partitions = min(partitions_by_size, spark.sparkContext.defaultParallelism)
    return table.repartition(num_partitions) if num_partitions > 1 else table


def require_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but raise `MissingInputError` unless all declared columns exist."""
    location = table_location(spark, data_dir, name)
    if not location.exists():
        raise MissingInputError(f"table {name} not found at {location.path}")
    table = read_table(spark, data_dir, name)
    actual_columns = spark.read.parquet(location.path).columns
    missing = [column for column in table.columns if column not in actual_columns]
    if missing:
        raise MissingInputError(f"table {name} lacks the columns {', '.join(missing)}")
    return table
