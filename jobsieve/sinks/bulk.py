"""Bulk documents for the backend: files with one ``{"positions": [...]}`` per line.

Records are hash-partitioned into documents by their unique key. This avoids a global sort, keeps
document sizes balanced regardless of data skew, and is deterministic across retries.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    format_string,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from jobsieve.sinks.tables import NumberedFolders

RECORDS_PER_DOCUMENT = 500
DOCUMENTS_PER_FILE = 100


def document_number(unique_key: str, record_count: int) -> Column:
    """Return a record's zero-based document number, given the approximate ``record_count``."""
    return pmod(
        xxhash64(unique_key), lit(max(1, ceil(record_count / RECORDS_PER_DOCUMENT)))
    )


def _file_number(document: Column) -> Column:
    return floor(document / DOCUMENTS_PER_FILE)


def document_name(batch: Column, document: Column) -> Column:
    """Return a document's location: its partition path, then '#' and its line number."""
    line_number = document % DOCUMENTS_PER_FILE + 1
    name = format_string(
        "batch=%d/file=%d#%d", batch, _file_number(document), line_number
    )
    return when(document.isNotNull(), name)


class BulkDocuments(NumberedFolders):
    """The export folder from which the backend's loader reads batches of documents."""

    def append_once(
        self, df: DataFrame, record: Column, document: Column, batch: int
    ) -> None:
        """Write each row's ``record`` into its ``document``, unless ``batch`` already exists."""
        if self.has(batch):
            return
        body = to_json(struct(sort_array(collect_list("record")).alias("positions")))
        documents = (
            df.select(record.alias("record"), document.alias("document"))
            .withColumn("file", _file_number(col("document")))
            .repartition("file")
            .groupBy("file", "document")
            .agg(body.alias("body"))
            .sortWithinPartitions("file", "document")
        )
        with self.part(batch).publishing() as staging:
            documents.select("file", "body").write.partitionBy("file").text(
                staging.path
            )
