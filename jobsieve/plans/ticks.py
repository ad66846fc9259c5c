"""Scheduler ticks: run due workflows on their new cards and log the results.

A watermark table tracks how far each workflow's cards have been processed. A tick first writes a
new version of that table, then references it in the journal batch that commits its jobs, so the
watermarks advance atomically with the saved jobs. The same batch stores every run's links as rows.
"""

from datetime import datetime, timedelta
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    format_string,
    lit,
    sort_array,
    substring,
)
from pyspark.sql.types import StructType

from jobsieve.folders import Folder
from jobsieve.functions.times import timestamp_literal
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.running import running_count_if, with_running_aggregates
from jobsieve.plans.extraction import Extraction, ExtractionBatch, saved_jobs_journal
from jobsieve.plans.run_log import (
    ERROR_SUMMARY_LENGTH,
    INTERRUPTED_NOTE,
    RunLog,
    metadata_document,
)
from jobsieve.plans.schedules import (
    advance_schedules,
    get_due_schedules,
    lock,
    schedule_table,
)
from jobsieve.settings import STORES_AS_OF, TICK_TIMES
from jobsieve.sinks.tables import AppendTable
from jobsieve.sources.landed import read_table
from jobsieve.workspace import (
    materialize,
    materialize_with_count,
    create_empty_df,
    observe_metrics,
    output_folder,
)

ERROR_DETAIL_LENGTH = 500

TICK_RESULT_SCHEMA = """
    schedule_id bigint, workflow_id bigint, run_id string, status string, records_processed bigint,
    easy_apply_count bigint, non_easy_apply_count bigint, next_run_at string
"""
WATERMARKS_SCHEMA = "workflow_id bigint, landed_through timestamp_ntz"
LINKS_SCHEMA = """
    card_id bigint, job_id string, apply_url string, tick_at timestamp_ntz, workflow_id bigint,
    schedule_id bigint, run_id string, link_no bigint
"""


class TickExtraction(Extraction):
    """Incremental extraction for ``runs`` of cards that landed after each workflow's watermark."""

    def __init__(
        self,
        data_dir: str,
        out: Folder,
        runs: DataFrame,
        landed_since: datetime | None,
        landed_before: datetime | None,
    ):
        super().__init__(out.spark, data_dir, out, landed_since)
        self.runs = runs
        self.landed_before = landed_before
        self.marks = AppendTable(out / "input_marks")

    def plan(
        self, entries: DataFrame, now: datetime, stop_at: datetime | None = None
    ) -> ExtractionBatch:
        cards = self.backlog(stop_at)
        watermarks = self._committed_marks()
        if self.landed_before:
            cards = cards.filter(
                col("landed_at") < timestamp_literal(self.landed_before)
            )
        entries = lookup_join(
            entries, self.runs.select("workflow_id"), ["workflow_id"], "left_semi"
        )
        watermark = coalesce("landed_through", timestamp_literal(datetime.min))
        entries, observation = observe_metrics(
            lookup_join(entries, watermarks, ["workflow_id"]),
            lowest=F.min(watermark).cast("string"),
        )
        entries = materialize(entries)

        # A literal lower bound lets the scan skip files that all these workflows have processed.
        min_watermark = lit(observation.get["lowest"]).cast("timestamp_ntz")
        candidate_watermarks = entries.select(
            "candidate_id", "workflow_id", "landed_through"
        )
        new_cards = lookup_join(
            cards.filter(col("landed_at") > min_watermark),
            candidate_watermarks,
            ["candidate_id"],
            "inner",
        )
        new_cards = new_cards.filter(col("landed_at") > watermark)
        by_workflow = watermarks.union(
            new_cards.select("workflow_id", "landed_at")
        ).groupBy("workflow_id")
        version = self.marks.next_number()
        self.marks.append(
            by_workflow.agg(F.max("landed_through").alias("landed_through")), version
        )

        batch = self.judge(
            new_cards.select(cards.columns), entries.drop("landed_through"), now
        )
        runs = self.runs.withColumnRenamed("started_at", "tick_at")
        jobs = lookup_join(batch.jobs, runs, ["workflow_id"], "inner")
        jobs = with_running_aggregates(
            jobs, ["run_id"], ["date_extracted", "card_id"], link_no=running_count_if()
        )
        jobs = jobs.withColumn("link_no", col("link_no") + 1)
        return ExtractionBatch(now, jobs, batch.note | {"marks_version": version})

    def _committed_marks(self) -> DataFrame:
        for batch in reversed(self.journal.numbers()):
            if version := self.journal.note(batch).get("marks_version"):
                return self.marks.read(version)
        return create_empty_df(self.spark, WATERMARKS_SCHEMA)


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
    landed_since: datetime | None = None,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Run one tick: lock due schedules, extract for their workflows, log, unlock and advance.

    Each workflow processes the cards that landed after its watermark. Pass ``landed_before`` if
    files are still arriving, to defer later cards to another tick. All due workflows share one
    extraction, so jobs are deduplicated across them. If two ticks start concurrently, only one
    commits its locks and the other fails before doing any work.
    """
    out = output_folder(spark, out_dir)
    table = schedule_table(out)
    schedules = table.read_or(read_table(spark, data_dir, "schedules"))
    due_schedules = (
        get_due_schedules(schedules, now)
        .filter("NOT locked")
        .select("schedule_id", "workflow_id")
    )
    run_id = format_string(
        f"{now:%Y%m%d_%H%M%S}-{table.last_number()}-%d", "schedule_id"
    )
    runs = due_schedules.withColumns(
        {"run_id": run_id, "started_at": timestamp_literal(now)}
    )
    runs, run_count = materialize_with_count(runs)
    if not run_count:
        return create_empty_df(spark, TICK_RESULT_SCHEMA)

    table.write(lock(schedules, runs).drop("chosen"))
    try:
        extraction = TickExtraction(data_dir, out, runs, landed_since, landed_before)
        results = _extract_and_log(extraction, runs, now)
    finally:
        advanced = table.write(
            advance_schedules(table.read_or(schedules), runs, now).drop("chosen")
        )
    return results.join(
        advanced.select("schedule_id", "next_run_at"), "schedule_id"
    ).select(
        "schedule_id",
        "workflow_id",
        "run_id",
        "status",
        "records_processed",
        "easy_apply_count",
        (col("job_count") - col("easy_apply_count")).alias("non_easy_apply_count"),
        "next_run_at",
    )


def _with_run_totals(runs: DataFrame, saved_jobs: DataFrame | None) -> DataFrame:
    """Add to each run the counts and keywords of its workflow's ``saved_jobs``, if any."""
    empty_keywords = array().cast("array<string>")
    defaults = {
        "job_count": lit(0),
        "easy_apply_count": lit(0),
        "keywords": empty_keywords,
    }
    if saved_jobs is None:
        return runs.withColumns(defaults)
    totals = saved_jobs.groupBy("workflow_id").agg(
        count("*").alias("job_count"),
        count_if("is_easy_apply").alias("easy_apply_count"),
        sort_array(collect_set("keyword")).alias("keywords"),
    )
    filled_columns = {
        name: coalesce(name, default) for name, default in defaults.items()
    }
    return runs.join(totals, "workflow_id", "left").withColumns(filled_columns)


def _extract_and_log(
    extraction: Extraction, runs: DataFrame, now: datetime
) -> DataFrame:
    """Open the run log entries, run the extraction, and close the entries with its outcome."""
    start_time = monotonic()
    run_log = RunLog(extraction.out)
    journal = extraction.journal
    batch = journal.next_number()

    def close_runs(
        saved_jobs: DataFrame | None, status: str, error_message: str | None = None
    ) -> DataFrame:
        # A run's links may not fit in one document, so reference the table that has them by run id.
        links_table = lit(
            journal.part(batch).path if journal.has(batch) else None
        ).alias("links_table")
        error_text = lit(error_message).cast("string")
        error_detail = substring(error_text, 1, ERROR_DETAIL_LENGTH).alias("error")
        metadata = metadata_document(
            ["schedule_id", "run_id", "workflow_id"], links_table, error_detail
        )
        closed_runs = _with_run_totals(runs, saved_jobs).withColumns(
            {
                "status": lit(status),
                "finished_at": timestamp_literal(
                    now + timedelta(seconds=monotonic() - start_time)
                ),
                "records_processed": col("job_count"),
                "error_summary": substring(error_text, 1, ERROR_SUMMARY_LENGTH),
            }
        )
        run_log.close(closed_runs.withColumn("metadata", metadata))
        return closed_runs

    run_log.open(runs)
    try:
        saved_jobs = extraction.run(extraction.validated_entries(), now)
    except KeyboardInterrupt:
        close_runs(
            journal.read(batch) if journal.has(batch) else None,
            "success",
            INTERRUPTED_NOTE,
        )
        raise
    except Exception as error:
        close_runs(None, "failed", str(error))
        raise
    return close_runs(saved_jobs, "success")


def read_run_links(out: Folder) -> DataFrame:
    """Read the links saved by all ticks so far as `LINKS_SCHEMA`, numbered within each run."""
    journal = saved_jobs_journal(out)
    batches = [
        batch for batch in journal.numbers() if "marks_version" in journal.note(batch)
    ]
    links = (
        journal.read_batches(batches)
        if batches
        else create_empty_df(out.spark, LINKS_SCHEMA)
    )
    return links.select(StructType.fromDDL(LINKS_SCHEMA).names)


def incremental_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ticks: str = TICK_TIMES,
) -> DataFrame:
    """Backfill ``ticks``, a comma-separated list of timestamps, and return every run's links.

    Each tick is a `scheduled_run` on the cards that landed before its timestamp.
    """
    out = output_folder(spark, out_dir)
    for now in sorted(
        datetime.fromisoformat(tick.strip()) for tick in ticks.split(",")
    ):
        scheduled_run(spark, data_dir, out.path, now, landed_before=now)
    return read_run_links(out)
