"""The main job: turn landed cards into new positions, history rows, a CSV export and bulk files.

A run is identified by its ``now`` timestamp and may span several batches. Each batch evaluates the
cards against the history version from the start of the run, counts jobs from earlier batches
toward the limits, and commits its saved jobs to a journal. All outputs are then written
idempotently from that journal batch. If a batch is killed, the next one writes its pending outputs
first. If two batches run concurrently, only the first to commit succeeds.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when

from jobsieve.folders import Folder
from jobsieve.functions.cards import get_capture_failure_reason
from jobsieve.functions.times import timestamp_literal, parse_timestamp
from jobsieve.plans.cards import build_job_records
from jobsieve.plans.configuration import (
    SEVERITIES,
    active_entries,
    validate_configs,
    read_configs,
)
from jobsieve.plans.dead_letters import capture_name
from jobsieve.plans.history import (
    history_table,
    is_retained,
    read_history,
    get_retained_job_ids,
    update_history,
)
from jobsieve.plans.limits import LIMIT_INPUT_COLUMNS
from jobsieve.plans.positions import position_fields
from jobsieve.plans.verdicts import get_saved_cards
from jobsieve.reporting import log, report
from jobsieve.session import run_concurrently
from jobsieve.settings import STORES_AS_OF
from jobsieve.sinks.bulk import BulkDocuments, document_number
from jobsieve.sinks.csv_backup import CsvBackup
from jobsieve.sinks.tables import AppendTable, Journal
from jobsieve.sources.landed import read_table
from jobsieve.workspace import output_folder

# Card columns stored in the journal in addition to the history columns.
PROVENANCE_COLUMNS = ["card_id", "page_id", "workflow_id", "keyword", "how"]

# Default cutoff for the first batch of `extraction_resume`.
FEED_MIDPOINT = datetime(2025, 2, 7)


class InvalidConfigurationError(ValueError):
    """Raised in strict mode when the configuration has findings of severity 'error'."""


@dataclass(frozen=True)
class ExtractionBatch:
    """An uncommitted journal batch: the ``jobs`` to save and their metadata in ``note``."""

    now: datetime
    jobs: DataFrame
    note: dict


def saved_jobs_journal(out: Folder) -> Journal:
    """Return the journal of saved jobs, which has one commit per extraction batch."""
    return Journal(out / "saved_jobs")


class Extraction:
    """Extracts jobs from landed tables into an output folder, which holds all extraction state."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out: Folder,
        landed_since: datetime | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out = out
        self.landed_since = landed_since
        self.journal = saved_jobs_journal(out)
        self.export = CsvBackup(out / "export")
        self.dead_letters = AppendTable(out / "dead_letters", ["reason"])
        self.bulk = BulkDocuments(out / "bulk")

    def validated_entries(self, strict: bool = False) -> DataFrame:
        """Validate the configuration, log the findings and return the active entries."""
        configs = read_configs(self.spark, self.data_dir, checked=True)
        counts = dict(
            validate_configs(configs).groupBy("finding").count().take(len(SEVERITIES))
        )
        errors = {
            name: count for name, count in counts.items() if SEVERITIES[name] == "error"
        }
        (log.warning if errors else log.info)("configuration findings: %s", counts)
        if strict and errors:
            raise InvalidConfigurationError(f"the configuration has errors: {errors}")
        return active_entries(configs)

    def backlog(self, stop_at: datetime | None) -> DataFrame:
        """Return the cards to process, limited to those seen before ``stop_at`` if given."""
        cards = read_table(self.spark, self.data_dir, "job_cards")
        if self.landed_since:
            cards = cards.filter(
                col("landed_at") >= timestamp_literal(self.landed_since)
            )
        return (
            cards.filter(col("seen_at") < timestamp_literal(stop_at))
            if stop_at
            else cards
        )

    def plan(
        self, entries: DataFrame, now: datetime, stop_at: datetime | None = None
    ) -> ExtractionBatch:
        """Build the next batch from the backlog, using cards seen before ``stop_at`` if given."""
        return self.judge(self.backlog(stop_at), entries, now)

    def judge(
        self, cards: DataFrame, entries: DataFrame, now: datetime
    ) -> ExtractionBatch:
        """Evaluate ``cards`` and return a batch of the jobs the run at ``now`` has yet to save."""
        version = history_table(self.out).last_number()
        committed_claims = None
        if previous_batch_ids := self._sittings_of(now):
            version = self.journal.note(previous_batch_ids[0])["history_version"]
            committed_claims = self.journal.read_batches(previous_batch_ids).select(
                "claim.*"
            )
        history = read_history(self.out, self.data_dir, version)
        saved_cards = get_saved_cards(
            cards, entries, get_retained_job_ids(history, now), committed_claims
        )
        claim = struct(*LIMIT_INPUT_COLUMNS).alias("claim")
        jobs = build_job_records(saved_cards).select(
            *history.columns, *PROVENANCE_COLUMNS, claim
        )
        return ExtractionBatch(
            now, jobs, {"now": now.isoformat(), "history_version": version}
        )

    def effects(self, batch: ExtractionBatch) -> DataFrame:
        """Count the rows that committing ``batch`` would delete, retain and write."""
        history = read_history(self.out, self.data_dir)
        combined = history.select(
            "id", is_retained(batch.now).alias("retained")
        ).unionByName(
            batch.jobs.select("id", lit(True).alias("retained"), "how"),
            allowMissingColumns=True,
        )
        retained = col("retained")
        capture_method = col("how")
        counts = {
            "history_purged": count_if(~retained),
            "history_after": count_distinct(when(retained, col("id"))),
            "easy_apply": count_if(capture_method == "easy"),
            "non_easy_apply": count_if(capture_method != "easy"),
            "dead_letters": F.count(get_capture_failure_reason(capture_method)),
        }
        totals = combined.agg(
            *(count.alias(effect) for effect, count in counts.items())
        )
        return totals.unpivot([], [*counts], "effect", "row_count")

    def run(
        self, entries: DataFrame, now: datetime, stop_at: datetime | None = None
    ) -> DataFrame:
        """Process one batch and return its saved jobs, as stored in the journal."""
        batch_id = self.journal.next_number()
        self._flush_pending()
        batch = self.plan(entries, now, stop_at)
        status = {"status": "interrupted" if stop_at else "success"}
        self.journal.append(batch.jobs, batch_id, batch.note | status)
        try:
            self._flush_pending()
        except KeyboardInterrupt:
            log.warning("interrupted: flushing the collected jobs before stopping")
            self._flush_pending()
            raise
        return self.journal.read(batch_id)

    def _sittings_of(self, now: datetime) -> list[int]:
        """Return the ids of the trailing journal batches that belong to the run at ``now``."""
        batch_ids = []
        for batch_id in reversed(self.journal.numbers()):
            if self.journal.note(batch_id)["now"] != now.isoformat():
                break
            batch_ids.insert(0, batch_id)
        return batch_ids

    def _flush_pending(self) -> None:
        for batch_id in self.journal.pending():
            self._flush(batch_id)
            self.journal.mark_done(batch_id)

    def _flush(self, batch_id: int) -> None:
        """Write a journal batch's outputs idempotently."""
        jobs = self.journal.read(batch_id)
        metadata = self.journal.note(batch_id)
        now = datetime.fromisoformat(metadata["now"])
        saved_count = jobs.count()
        record = struct(*position_fields())
        run_concurrently(
            self.spark,
            lambda: update_history(
                self.out, self.data_dir, now, jobs if saved_count else None
            ),
            lambda: self.export.append_once(jobs, batch_id),
            lambda: self.dead_letters.append_once(_build_dead_letters(jobs), batch_id),
        )
        self.bulk.append_once(
            jobs, record, document_number("id", saved_count), batch_id
        )
        report(
            self.out, "extraction", sitting=batch_id, jobs_saved=saved_count, **metadata
        )


def _build_dead_letters(jobs: DataFrame) -> DataFrame:
    failed = jobs.withColumn("reason", get_capture_failure_reason(col("how"))).dropna(
        subset="reason"
    )
    return failed.select(
        "job_id", "reason", "card_id", "page_id", capture_name("date_extracted")
    )


def extraction_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
    landed_since: datetime | None = None,
    stop_at: datetime | None = None,
    dry_run: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Turn landed cards into new positions, and write history, CSV export and bulk documents.

    Returns the saved positions. Processes all cards, or only those landed at or after
    ``landed_since``. ``stop_at`` limits the batch to cards seen before that time; call again with
    the same ``now`` to resume the run. ``dry_run`` leaves ``out_dir`` unchanged and returns the
    affected row counts instead. ``strict`` raises if the configuration has errors.
    """
    extraction = Extraction(
        spark, data_dir, output_folder(spark, out_dir), landed_since
    )
    entries = extraction.validated_entries(strict)
    if dry_run:
        return extraction.effects(extraction.plan(entries, now, stop_at))
    jobs = extraction.run(entries, now, stop_at)
    lineage_columns = ["job_id", "card_id", "candidate_id", "date_extracted"]
    positions = jobs.select(*lineage_columns, *position_fields())
    return positions.drop(
        "apply_url", "source", "source_uid", "source_job_id", "status"
    )


def extraction_dry_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
) -> DataFrame:
    """Count the rows an extraction would delete and write, without changing anything."""
    return extraction_run(spark, data_dir, out_dir, now, dry_run=True)


def extraction_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
    stop_at: datetime = FEED_MIDPOINT,
) -> DataFrame:
    """Process the backlog in two batches and return the exported jobs with their batch id."""
    extraction = Extraction(spark, data_dir, output_folder(spark, out_dir))
    entries = extraction.validated_entries()
    extraction.run(entries, now, stop_at)
    extraction.run(entries, now)
    return extraction.export.read().select(
        col("source_job_id").alias("job_id"),
        "title",
        "company",
        "job_url_type",
        parse_timestamp("date_extracted").alias("date_extracted"),
        col("batch").alias("sitting"),
    )
