"""Schedule table operations: find due workflows, manage locks and set next run times."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from jobsieve.folders import Folder
from jobsieve.functions import json_values as js
from jobsieve.functions.text import or_default
from jobsieve.functions.times import (
    add_periods,
    timestamp_literal,
    parse_timestamp,
    format_timestamp,
)
from jobsieve.operators.groups import first_per_group, last_per_group
from jobsieve.plans.run_log import RunLog
from jobsieve.reporting import report
from jobsieve.settings import STORES_AS_OF
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.api import RECORD_ORDER, read_responses, unwrap_records
from jobsieve.sources.landed import read_table, read_tables
from jobsieve.workspace import materialize, output_folder


def schedule_table(output_dir: Folder) -> SnapshotTable:
    """Return the schedule table, shared by all jobs that use the same output folder."""
    return SnapshotTable(output_dir / "schedules")


def get_due_schedules(schedules: DataFrame, now: datetime) -> DataFrame:
    """Return each workflow's first due schedule. An unparseable next run time counts as due."""
    parsed = schedules.filter(col("workflow_id").isNotNull()).select(
        "workflow_id",
        "schedule_id",
        parse_timestamp("next_run_at").alias("next_run"),
        col("is_running").eqNullSafe(1).alias("locked"),
    )
    is_due = or_default(col("next_run") <= timestamp_literal(now), True)
    return first_per_group(parsed.filter(is_due), ["workflow_id"], ["schedule_id"])


def due_schedules(
    spark: SparkSession, data_dir: str, now: datetime = STORES_AS_OF
) -> DataFrame:
    """Return each workflow's currently due schedule and its lock status."""
    return get_due_schedules(read_table(spark, data_dir, "schedules"), now)


def _update_schedules(
    schedules: DataFrame, selected: DataFrame, **updates: Column | int
) -> DataFrame:
    """Apply ``updates`` to the ``selected`` schedules and flag them in the ``chosen`` column."""
    flags = selected.select("schedule_id", lit(True).alias("chosen"))
    flagged = schedules.join(flags, "schedule_id", "left").fillna(False, ["chosen"])
    return flagged.withColumns(
        {
            name: when(col("chosen"), value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def lock(schedules: DataFrame, selected: DataFrame) -> DataFrame:
    """Return all schedules, with the ``selected`` ones marked as running."""
    return _update_schedules(schedules, selected, is_running=1)


def advance_schedules(
    schedules: DataFrame, selected: DataFrame, now: datetime
) -> DataFrame:
    """Return all schedules, with ``selected`` ones unlocked and due one interval after ``now``."""
    return _update_schedules(
        schedules,
        selected,
        next_run_at=format_timestamp(add_periods(now, "frequency", "interval_value")),
        last_run_at=format_timestamp(timestamp_literal(now)),
        is_running=0,
    )


def schedule_advance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
) -> DataFrame:
    """Update the schedule table after a tick, setting the next run time of schedules that ran."""
    table = schedule_table(output_folder(spark, out_dir))
    schedules = table.read_or(read_table(spark, data_dir, "schedules"))
    updated = materialize(
        advance_schedules(
            schedules, get_due_schedules(schedules, now).filter("NOT locked"), now
        )
    )
    table.write(updated.drop("chosen"))
    advanced = col("chosen").alias("advanced")
    return updated.select(
        "schedule_id", advanced, "next_run_at", "last_run_at", "is_running"
    )


def _get_lock_holders(locks: DataFrame, run_log: RunLog) -> DataFrame:
    """Return the run that acquired each schedule's latest lock, unless it has released it."""
    lock_history = locks.withColumnsRenamed(
        {"locked_at": "started_at", "unlocked_at": "finished_at"}
    )
    if run_log.table.numbers():
        logged_runs = run_log.table.read().select(lock_history.drop("lock_id").columns)
        lock_history = lock_history.unionByName(logged_runs, allowMissingColumns=True)
    latest_locks = last_per_group(
        lock_history, ["schedule_id"], ["started_at", "lock_id", "run_id"]
    )
    return latest_locks.filter("finished_at IS NULL").select(
        "schedule_id", "run_id", "started_at"
    )


def schedule_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
    workflow_id: int | None = None,
    longest_run_hours: float = 6,
) -> DataFrame:
    """Release stale locks left by a killed tick and make those schedules due immediately.

    A lock is kept if the run log or the landed locks show that a run acquired it within the last
    ``longest_run_hours``. Older runs are marked as failed. Returns the released schedules, limited
    to ``workflow_id`` if given.
    """
    output_dir = output_folder(spark, out_dir)
    table = schedule_table(output_dir)
    run_log = RunLog(output_dir)
    landed_schedules, locks = read_tables(
        spark, data_dir, "schedules", "schedule_locks"
    )
    schedules = table.read_or(landed_schedules)
    locked = schedules.filter(col("is_running") == 1).select(
        "schedule_id", "workflow_id"
    )
    if workflow_id is not None:
        locked = locked.filter(col("workflow_id") == workflow_id)
    is_expired = col("started_at") < timestamp_literal(
        now - timedelta(hours=longest_run_hours)
    )
    locked = locked.join(_get_lock_holders(locks, run_log), "schedule_id", "left")
    stale_locks = materialize(locked.filter(or_default(is_expired, True)))

    timed_out_runs = first_per_group(
        stale_locks.dropna(subset="run_id"), ["run_id"], ["schedule_id"]
    )
    run_log.give_up(timed_out_runs, now)
    updated = _update_schedules(
        schedules,
        stale_locks,
        is_running=0,
        next_run_at=format_timestamp(timestamp_literal(now)),
    )
    return table.write(updated.drop("chosen")).join(
        stale_locks, "schedule_id", "left_semi"
    )


def get_latest_schedules(responses: DataFrame) -> DataFrame:
    """Return the latest backend record for each schedule, in the schedule table's schema."""

    def extract_field(name: str, data_type: str = "string") -> Column:
        return (
            js.as_text(js.member(col("record"), name)).try_cast(data_type).alias(name)
        )

    workflow_id_cols = (
        extract_field(name, "bigint")
        for name in ("automation_workflow_id", "workflow_id")
    )
    schedules = unwrap_records(responses.filter(col("kind") == "schedule")).select(
        *RECORD_ORDER,
        extract_field("id", "bigint").alias("schedule_id"),
        coalesce(*workflow_id_cols).alias("workflow_id"),
        extract_field("frequency"),
        extract_field("interval_value", "int"),
        extract_field("next_run_at"),
        extract_field("last_run_at"),
        extract_field("is_running", "int"),
    )
    valid_schedules = schedules.dropna(subset="schedule_id")
    return last_per_group(valid_schedules, ["schedule_id"], RECORD_ORDER).drop(
        *RECORD_ORDER
    )


def schedule_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert schedules from the landed backend responses into the schedule table.

    For existing schedules, only the workflow, frequency and interval are updated. Run times and
    locks are managed by ticks, and overwriting them from a stale response would trigger a rerun.
    """
    output_dir = output_folder(spark, out_dir)
    merge_result = schedule_table(output_dir).merge(
        get_latest_schedules(read_responses(spark, data_dir)),
        ["schedule_id"],
        refresh=["workflow_id", "frequency", "interval_value"],
        initial=read_table(spark, data_dir, "schedules"),
    )
    report(output_dir, "schedule_sync", **merge_result.counts)
    return merge_result.stored
