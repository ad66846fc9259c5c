"""Maintain the run log (one row per run, updated when it ends) and build its JSON metadata."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    substring,
    to_json,
    when,
)

from jobsieve.folders import Folder
from jobsieve.functions.cards import classify_apply_method, apply_url
from jobsieve.functions.text import empty_to_null
from jobsieve.functions.times import (
    to_calendar_date,
    format_iso_timestamp,
    timestamp_literal,
)
from jobsieve.operators.groups import first_per_group, collect_ordered_list
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.running import running_count_if, with_running_aggregates
from jobsieve.plans.cards import SEEN_ORDER, get_identified_cards
from jobsieve.plans.runs import (
    first_event_value,
    closing_event,
    count_events,
    distinct_events,
)
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_table, read_tables
from jobsieve.workspace import materialize, output_folder

# The backend has no status for an interrupted run, so it is logged as a success with this note.
INTERRUPTED_NOTE = "Interrupted by user (Ctrl+C) - Marked as Success"
ABANDONED_NOTE = "The run never finished, and its lock was released"
ERROR_SUMMARY_LENGTH = 250

# Columns set alongside the status when a run is closed, with their data types.
RESULT_COLUMNS = {
    "finished_at": "timestamp_ntz",
    "records_processed": "bigint",
    "error_summary": "string",
    "metadata": "string",
}


def _empty_result_columns(status: str) -> dict[str, Column]:
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in RESULT_COLUMNS.items()
    }
    return null_columns | {"status": lit(status)}


class RunLog:
    """The stored table of runs, keyed by ``run_id``."""

    def __init__(self, out: Folder):
        self.table = SnapshotTable(out / "run_log")

    def open(self, runs: DataFrame) -> None:
        """Insert a 'running' row for each run that is not yet in the log."""
        self._merge(runs.withColumns(_empty_result_columns("running")), refresh=[])

    def give_up(self, runs: DataFrame, now: datetime) -> None:
        """Mark abandoned runs, which ended without closing their log entries, as failed."""
        overrides = {
            "finished_at": timestamp_literal(now),
            "error_summary": lit(ABANDONED_NOTE),
        }
        self.close(runs.withColumns(_empty_result_columns("failed") | overrides))

    def close(self, runs: DataFrame) -> DataFrame:
        """Set the status and `RESULT_COLUMNS` of the given runs, and return the full log."""
        return self._merge(runs, refresh=["status", *RESULT_COLUMNS])

    def _merge(self, runs: DataFrame, refresh: list[str]) -> DataFrame:
        columns = [
            "run_id",
            "schedule_id",
            "workflow_id",
            "status",
            "started_at",
            *RESULT_COLUMNS,
        ]
        return self.table.merge(runs.select(*columns), ["run_id"], refresh).stored


def derive_run_outcomes(events: DataFrame, schedules: DataFrame) -> DataFrame:
    """Derive each run's outcome from its events; ``finished_at`` is null until a terminal event."""
    runs = distinct_events(events, "schedule_id", "event", "message").groupBy("run_id")
    runs = runs.agg(
        first_event_value("schedule_id").alias("schedule_id"),
        F.min("ts").alias("started_at"),
        closing_event("message").alias("end"),
        count_events("job_saved").alias("saved"),
    )
    has_failed = col("end.event") == "run_error"
    summary = when(
        has_failed, empty_to_null(substring("end.message", 1, ERROR_SUMMARY_LENGTH))
    ).when(col("end.event") == "run_interrupted", INTERRUPTED_NOTE)
    return lookup_join(
        runs, schedules.select("schedule_id", "workflow_id"), ["schedule_id"]
    ).select(
        "run_id",
        "schedule_id",
        "workflow_id",
        when(has_failed, "failed").otherwise("success").alias("status"),
        "started_at",
        col("end.ts").alias("finished_at"),
        when(has_failed, 0).otherwise(col("saved")).alias("records_processed"),
        summary.alias("error_summary"),
        lit(None).cast("string").alias("metadata"),
    )


def run_log_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the run log from run events: insert new runs and close finished ones."""
    runs = materialize(
        derive_run_outcomes(*read_tables(spark, data_dir, "run_events", "schedules"))
    )
    run_log = RunLog(output_folder(spark, out_dir))
    run_log.open(runs)
    return run_log.close(runs.filter(col("finished_at").isNotNull())).drop("metadata")


def metadata_document(
    parameters: list[str], links: Column, *extra_fields: Column
) -> Column:
    """Build the JSON metadata for a run log entry.

    Reads the columns ``started_at``, ``finished_at``, ``keywords``, ``job_count`` and
    ``easy_apply_count``, and those named in ``parameters``.
    """
    jobs = struct(
        col("job_count").alias("count"),
        "easy_apply_count",
        (col("job_count") - col("easy_apply_count")).alias("non_easy_apply_count"),
        links,
    )
    return to_json(
        struct(
            to_calendar_date("started_at").cast("string").alias("date_run"),
            format_iso_timestamp("started_at").alias("start_time"),
            format_iso_timestamp("finished_at").alias("end_time"),
            struct(*parameters).alias("run_parameters_used"),
            col("keywords").alias("keywords_used"),
            jobs.alias("jobs_extracted"),
            *extra_fields,
        )
    )


def get_jobs_seen_per_run(cards: DataFrame) -> DataFrame:
    """Return the first card per run and job, with its ``apply_url`` and apply method (``how``)."""
    keys = ["run_id", "job_id"]
    identified_cards = get_identified_cards(cards).select(
        *keys, *SEEN_ORDER, classify_apply_method().alias("how"), "apply_button"
    )
    url = apply_url(col("how"), col("apply_button"))
    return first_per_group(identified_cards, keys, SEEN_ORDER).withColumn(
        "apply_url", url
    )


def build_result_documents(cards: DataFrame) -> DataFrame:
    """Build a `metadata_document` per run, collecting only the values it lists, not whole cards."""
    keywords = cards.groupBy("run_id", "keyword").agg(
        F.min(struct(*SEEN_ORDER)).alias("first"), F.max("seen_at").alias("last_seen")
    )
    runs = keywords.groupBy("run_id").agg(
        collect_ordered_list("keyword", ["first"]).alias("keywords"),
        F.min("first.seen_at").alias("started_at"),
        F.max("last_seen").alias("finished_at"),
    )
    jobs = get_jobs_seen_per_run(cards).groupBy("run_id")
    jobs = jobs.agg(
        count("*").alias("job_count"),
        count_if(col("how") == "easy").alias("easy_apply_count"),
        collect_ordered_list("apply_url", SEEN_ORDER).alias("links"),
    )
    links = coalesce("links", array())
    summaries = runs.join(jobs, "run_id", "left").fillna(0)
    return summaries.select(
        "run_id",
        "job_count",
        "easy_apply_count",
        (col("job_count") - col("easy_apply_count")).alias("non_easy_apply_count"),
        array_join(links, "\n").alias("links"),
        array_join("keywords", "|").alias("keywords_used"),
        metadata_document(["run_id"], links.alias("links")).alias("document"),
    )


def run_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the postings seen in each run as the run log's JSON metadata document."""
    return build_result_documents(read_table(spark, data_dir, "job_cards"))


def run_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `run_result_documents` links as numbered rows, for runs too large for one document."""
    jobs = get_jobs_seen_per_run(read_table(spark, data_dir, "job_cards")).drop(
        "apply_button", "how"
    )
    numbered = with_running_aggregates(
        jobs, ["run_id"], SEEN_ORDER, earlier=running_count_if()
    )
    return numbered.select(
        "run_id", (col("earlier") + 1).alias("link_no"), "job_id", "apply_url"
    )
