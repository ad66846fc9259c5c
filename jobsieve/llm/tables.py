"""Helpers for reading corpus tables and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from jobsieve.session import configured
from jobsieve.sources.landed import table_location
from jobsieve.workspace import (
    BucketSpec,
    materialize,
    materialize_bucketed,
    observe_metrics,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Approximate amount of compressed text that justifies a separate task.
BYTES_PER_TASK = 512 << 10
# Files larger than this have multiple row groups, which Spark splits across tasks automatically.
ROW_GROUP_BYTES = 128 << 20

_STORE_SPARK_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch has several off-heap copies across the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
    # Spark skips a repartition that a table's bucketing satisfies, so the scan must stay bucketed.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Tables have one bucket per task, so allow as many buckets as a shuffle can have partitions.
    "spark.sql.sources.bucketing.maxBuckets": 1 << 24,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_location(spark, data_dir, name).path
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file as it may have only one row group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    location = table_location(spark, data_dir, "documents")
    if not location.is_file() or location.size() > ROW_GROUP_BYTES:
        return docs
    n_tasks = min(
        location.size() // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return docs.repartition(n_tasks) if n_tasks > 1 else docs


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, sanitised ``text`` and ``extra_columns``, dropping rows with a null id."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("bigint"), sanitise_text(), *extra_columns
    )


def assign_fold(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def store(rows: DataFrame, layout: BucketSpec | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage, clean up their shuffle files and return a scan.

    A downstream step that repartitions the scan to match ``layout`` needs no shuffle, but must
    also be materialized with `store`.
    """
    with configured(rows.sparkSession, _STORE_SPARK_CONF):
        return materialize_bucketed(rows, layout) if layout else materialize(rows)


def store_with_metrics(
    rows: DataFrame, layout: BucketSpec | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like `store`, but also compute aggregate metrics in the same pass (0 for empty input)."""
    rows, observation = observe_metrics(rows, **metrics)
    return store(rows, layout), {
        name: observation.get.get(name) or 0 for name in metrics
    }
