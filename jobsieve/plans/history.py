"""The history of saved jobs, used to deduplicate postings within the retention period."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StructType

from jobsieve.folders import Folder
from jobsieve.operators.groups import last_per_group
from jobsieve.plans.cards import (
    RECORD_INPUT_COLUMNS,
    SEEN_ORDER,
    get_identified_cards,
    build_job_records,
)
from jobsieve.reporting import report
from jobsieve.session import run_concurrently
from jobsieve.settings import RETENTION_DAYS, STORES_AS_OF
from jobsieve.sinks.csv_backup import CsvBackup
from jobsieve.sinks.expiring import ExpiringTable, not_expired
from jobsieve.sources.landed import read_table, read_tables
from jobsieve.sources.schemas import SCHEMAS
from jobsieve.workspace import output_folder


def history_table(out: Folder) -> ExpiringTable:
    """Return the history table, shared by all jobs that use the same output folder."""
    return ExpiringTable(out / "history", key="id", time="date_extracted")


def read_history(out: Folder, data_dir: str, version: int | None = None) -> DataFrame:
    """Read the latest history or a given ``version``; version 0 is the initial landed table."""
    table = history_table(out)
    landed = read_table(out.spark, data_dir, "extracted_jobs")
    version = table.last_number() if version is None else version
    return table.read(version).select(landed.columns) if version else landed


def update_history(
    out: Folder,
    data_dir: str,
    now: datetime,
    jobs: DataFrame | None,
    days: int = RETENTION_DAYS,
) -> None:
    """Purge history rows more than ``days`` old, then add any newly saved ``jobs``."""
    landed = read_table(out.spark, data_dir, "extracted_jobs")
    history_table(out).change(landed, now - timedelta(days=days), jobs)


def is_retained(now: datetime, days: int = RETENTION_DAYS) -> Column:
    """Check whether a history row is at most ``days`` old; rows without a date never expire."""
    return not_expired("date_extracted", now - timedelta(days=days))


def get_retained_job_ids(history: DataFrame, now: datetime) -> DataFrame:
    """Return the distinct job ids of unexpired history rows."""
    return (
        history.filter(is_retained(now))
        .select("job_id")
        .filter("job_id IS NOT NULL")
        .distinct()
    )


def history_cleanup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Purge expired rows from the history and report the retained and deleted counts."""
    out = output_folder(spark, out_dir)
    retained = is_retained(now, days)
    counts = read_history(out, data_dir).agg(count_if(retained), count_if(~retained))
    update = partial(update_history, out, data_dir, now, None, days)
    (retained_count, deleted_count), _ = run_concurrently(spark, counts.first, update)
    report(out, "history_cleanup", kept=retained_count, deleted=deleted_count)
    return read_history(out, data_dir)


def history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each posting's latest card into the history, replacing whole rows by id."""
    out = output_folder(spark, out_dir)
    cards, landed = read_tables(spark, data_dir, "job_cards", "extracted_jobs")
    cards = get_identified_cards(cards).select("job_id", *RECORD_INPUT_COLUMNS)
    latest = build_job_records(last_per_group(cards, ["job_id"], SEEN_ORDER)).select(
        *landed.columns
    )
    merge_result = history_table(out).merge(latest, ["id"], initial=landed)
    report(out, "history_upsert", **merge_result.counts)
    return merge_result.with_change.replace("updated", "replaced", "change")


def _conform_to_schema(generation: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS["extracted_jobs"])
    has_all_columns = set(schema.names) <= set(generation.columns)
    if "generation" not in generation.columns:
        generation = generation.withColumn(
            "generation", lit("new" if has_all_columns else "old")
        )
    return generation.to(schema.add("generation", "string"))


def upgrade_history(
    generations: Sequence[DataFrame], out_dir: str | None = None
) -> DataFrame:
    """Migrate history data written with different schema versions into one table.

    Columns are matched by name, and those missing from an older schema are filled with nulls.
    ``generation`` marks such rows 'old' and the others 'new', to distinguish a value that was
    never recorded from one that is unknown.
    """
    upgraded = reduce(DataFrame.unionByName, map(_conform_to_schema, generations))
    return history_table(output_folder(upgraded.sparkSession, out_dir)).write(upgraded)


def csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
) -> DataFrame:
    """Append the history to the CSV backup and return the backup's contents.

    Rows that have expired as of ``now`` are written first, in a separate batch.
    """
    out = output_folder(spark, out_dir)
    history = read_history(out, data_dir)
    backup = CsvBackup(out / "history_backup")
    backup.append(history.filter(~is_retained(now)))
    backup.append(history.filter(is_retained(now)))
    return backup.read().drop("batch")
