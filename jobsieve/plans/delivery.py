"""Run an extraction, load the position table, and verify that every job was delivered."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobsieve.plans.extraction import Extraction
from jobsieve.plans.positions import reconcile_store, upsert_positions
from jobsieve.reporting import report
from jobsieve.settings import BOARD_SOURCE, STORES_AS_OF
from jobsieve.workspace import output_folder

# Journal step that marks a batch as loaded into the position table.
POSITIONS_STEP = "positions"

DISPLAY_COLUMNS = [
    "title",
    "company_name",
    "zip",
    "country",
    "job_url",
    "job_url_type",
    "status",
]


def extraction_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
) -> DataFrame:
    """Extract jobs, upsert them into the position table, and reconcile it with the stored history.

    Returns every reconciled job with its position. ``saved`` flags jobs delivered by this run:
    this extraction's, and any left pending by an interrupted run or a standalone `extraction_run`.
    """
    out_path = output_folder(spark, out_dir)
    extraction = Extraction(spark, data_dir, out_path)
    extraction.run(extraction.validated_entries(), now)
    pending_batches = extraction.journal.pending(POSITIONS_STEP)
    jobs = extraction.journal.read_batches(pending_batches)
    merge_result = upsert_positions(jobs, data_dir, out_path, now)
    for batch in pending_batches:
        extraction.journal.mark_done(batch, POSITIONS_STEP)
    inserted = merge_result.counts["inserted"]
    updated = merge_result.counts["updated"]
    report(
        out_path,
        "extraction_delivery",
        saved=inserted + updated,
        inserted=inserted,
        updated=updated,
    )

    positions = merge_result.with_change.filter(col("source") == BOARD_SOURCE.text())
    positions = positions.withColumnRenamed("source_uid", "job_id")
    is_saved = (col("change") != "kept").eqNullSafe(True).alias("saved")
    reconciled = reconcile_store(data_dir, out_path).join(positions, "job_id", "left")
    return reconciled.select(
        "job_id", is_saved, "outcome", *DISPLAY_COLUMNS, "updated_at", "change"
    )
