"""Publish positions to the backend via bulk documents, its endpoint or direct database writes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from jobsieve.functions.text import is_blank
from jobsieve.operators.groups import last_per_group
from jobsieve.plans.history import read_history
from jobsieve.plans.positions import (
    POSITION_KEY,
    REFRESHED_COLUMNS,
    SAVED_ORDER,
    position_fields,
    build_position_rows,
)
from jobsieve.reporting import report
from jobsieve.settings import DELIVERY_CONNECTIONS
from jobsieve.sinks.bulk import BulkDocuments, document_name, document_number
from jobsieve.sinks.delivery import BulkEndpoint, DatabaseTable, deliver
from jobsieve.sinks.tables import AppendTable, Journal, SnapshotTable
from jobsieve.workspace import observe_metrics, output_folder

# The backend rejects the entire batch if any of these fields is blank in any record.
REQUIRED_FIELDS = ["source_uid", "title", "job_url"]


def _rejection_reason() -> Column:
    return coalesce(
        *(when(is_blank(f"record.{n}"), f"no_{n}") for n in REQUIRED_FIELDS)
    )


def _get_latest_entries(ledger: Journal) -> DataFrame:
    """Return the latest ledger entry per id. Only ids that were quarantined can have several."""
    batches = ledger.numbers()
    entries = ledger.read_batches(batches)
    return last_per_group(entries, ["id"], ["batch"]) if len(batches) > 1 else entries


def _get_pending_records(records: DataFrame, ledger: Journal) -> DataFrame:
    """Return the records that are new or have changed since they were quarantined."""
    if not ledger.numbers():
        return records
    rejected_record = when(col("reason").isNotNull(), col("record")).alias("refused")
    joined = records.join(
        _get_latest_entries(ledger).select("id", "batch", rejected_record), "id", "left"
    )
    return joined.filter("batch IS NULL OR refused != record").select(records.columns)


def position_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish saved jobs as bulk documents, and quarantine records that would fail a batch.

    Each record's destination is first committed to a write-ahead ledger, from which the documents
    and quarantine table are then written. A rerun completes any pending batches, and adds only
    records that are new or have changed since they were quarantined.
    """
    out = output_folder(spark, out_dir)
    ledger = Journal(out / "publication_ledger")
    documents = BulkDocuments(out / "published_positions")
    quarantine = AppendTable(out / "quarantined_positions")
    is_valid = col("reason").isNull()

    new_batch = ledger.next_number()
    records = read_history(out, data_dir).select(
        "id", struct(*position_fields()).alias("record")
    )
    records = _get_pending_records(records, ledger).withColumn(
        "reason", _rejection_reason()
    )
    document = when(is_valid, document_number("id", records.filter(is_valid).count()))
    ledger.append(records.withColumn("document", document), new_batch)

    pending_batches = ledger.pending()
    for batch in pending_batches:
        entries = ledger.read(batch)
        documents.append_once(
            entries.filter(is_valid), col("record"), col("document"), batch
        )
        quarantine.append_once(
            entries.filter(~is_valid).select("id", "reason", "record.*"), batch
        )
        ledger.mark_done(batch)
    counts = (
        ledger.read_batches(pending_batches)
        .agg(count("document"), count("reason"))
        .first()
    )
    report(out, "position_publish", published=counts[0], quarantined=counts[1])

    return _get_latest_entries(ledger).select(
        "id",
        *(f"record.{name}" for name in REQUIRED_FIELDS),
        when(is_valid, "published").otherwise("quarantined").alias("outcome"),
        "reason",
        document_name(col("batch"), col("document")).alias("document"),
    )


def export_to_database(
    jobs: DataFrame,
    connect: Callable[[], object],
    dialect: str,
    now: datetime,
    out_dir: str | None = None,
    table: str = "position",
) -> DataFrame:
    """Upsert like `position_upsert`, but directly into the backend database; store the receipts.

    ``connect`` is called on the executors and returns a DB-API connection.
    """
    destination = DatabaseTable(
        connect, table, POSITION_KEY, REFRESHED_COLUMNS, dialect
    )
    return _deliver_and_record(build_position_rows(jobs, now), destination, out_dir)


def export_to_endpoint(
    jobs: DataFrame, endpoint: BulkEndpoint, out_dir: str | None = None
) -> DataFrame:
    """Post each saved job's latest position record to the backend and store the receipts."""
    latest_jobs = last_per_group(
        jobs.filter(col("job_id") != ""), ["job_id"], SAVED_ORDER
    )
    return _deliver_and_record(
        latest_jobs.select(*position_fields()), endpoint, out_dir
    )


def _deliver_and_record(
    positions: DataFrame, destination: DatabaseTable | BulkEndpoint, out_dir: str | None
) -> DataFrame:
    out = output_folder(positions.sparkSession, out_dir)
    is_rejected = col("outcome") == "refused"
    receipts, counts = observe_metrics(
        deliver(positions, POSITION_KEY, destination, DELIVERY_CONNECTIONS.number()),
        delivered=count_if(~is_rejected),
        refused=count_if(is_rejected),
    )
    stored = SnapshotTable(out / "delivery_receipts").write(receipts)
    report(out, "delivery", **counts.get)
    return stored
