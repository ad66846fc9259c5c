"""Test the outputs of extraction runs and scheduler ticks, including interrupts and restarts."""

import json
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from jobsieve.plans.backfill import daily_backfill
from jobsieve.plans.extraction import (
    Extraction,
    InvalidConfigurationError,
    extraction_run,
)
from jobsieve.plans.history import history_table
from jobsieve.plans.run_log import INTERRUPTED_NOTE, RunLog
from jobsieve.plans.schedules import schedule_release, schedule_table
from jobsieve.plans.ticks import scheduled_run
from jobsieve.session import configured
from jobsieve.settings import WORKFLOW_FILES
from jobsieve.sinks.bulk import BulkDocuments
from jobsieve.sinks.csv_backup import CsvBackup
from jobsieve.sinks.tables import AppendTable
from jobsieve.workspace import scratch_scope
from tests.odd_tables import PASSWORD
from tests.support import (
    START,
    at,
    to_multiset,
    card,
    entry,
    land,
    collect_records,
    parametrize_runs,
    read_stored_text,
)


def published(bulk_dir: Path) -> list[dict]:
    lines = (line for file in bulk_dir.glob("batch=*/*/part-*") for line in file.open())
    return [position for line in lines for position in json.loads(line)["positions"]]


@pytest.fixture
def data_dir(tmp_path):
    cards = [card(1, "1"), card(2, "2"), card(3, "1"), card(4, "3", seen_at=at(days=2))]
    schedules = [
        {"schedule_id": 1, "workflow_id": 1},
        {"schedule_id": 2, "workflow_id": 2, "is_running": 1},
    ]
    return land(
        tmp_path / "in",
        job_cards=cards,
        candidate_configs=[entry()],
        schedules=schedules,
    )


@parametrize_runs("extraction_run")
def test_all_outputs_match_saved_jobs(run):
    saved_jobs = to_multiset(run.rows, "job_id", "title", "job_url_type")
    exported_df = CsvBackup(run.out / "export").read()
    assert (
        to_multiset(exported_df, "source_job_id", "title", "job_url_type") == saved_jobs
    )
    assert (
        to_multiset(
            published(run.out_dir / "bulk"), "source_uid", "title", "job_url_type"
        )
        == saved_jobs
    )

    expected_counts = {
        row["effect"]: row["row_count"] for row in run.expected["extraction_dry_run"]
    }
    history = to_multiset(history_table(run.out).read(), "id", "date_extracted")
    assert history.total() == expected_counts["history_after"]
    assert to_multiset(run.rows, "job_id", "date_extracted") <= history
    assert (
        AppendTable(run.out / "dead_letters").read().count()
        == expected_counts["dead_letters"]
    )


@parametrize_runs(
    "extraction_run",
    "scheduled_run",
    "config_validation",
    "candidate_scrub",
    on=["odd"],
)
def test_no_password_is_written(run):
    assert PASSWORD not in read_stored_text(run.out_dir)


@parametrize_runs("extraction_dry_run")
def test_dry_run_writes_nothing(run):
    assert not run.out_dir.exists()


@parametrize_runs("extraction_resume", on=["odd"])
def test_stopped_run_is_recorded_as_interrupted(run):
    journal = AppendTable(run.out / "saved_jobs")
    assert [journal.note(batch)["status"] for batch in (1, 2)] == [
        "interrupted",
        "success",
    ]


def test_job_is_saved_again_only_after_expiry(spark, data_dir, out):
    def extract_job_ids(now) -> set[str]:
        return {
            row["job_id"]
            for row in collect_records(extraction_run(spark, data_dir, out.path, now))
        }

    assert extract_job_ids(at(days=2)) == {"1", "2", "3"}
    assert extract_job_ids(at(days=2)) == set()
    assert extract_job_ids(at(days=4)) == {"1", "2"}


def test_incremental_run_with_workflow_files(spark, data_dir, tmp_path, out):
    pytest.importorskip("yaml")
    workflow_file = tmp_path / "workflow.yaml"
    workflow_file.write_text(json.dumps({"candidates": [entry(password=PASSWORD)]}))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with configured(spark, {WORKFLOW_FILES.key: workflow_file}), scratch_scope(spark):
        saved_df = extraction_run(spark, data_dir, out.path, landed_since=at(days=1))
        assert to_multiset(saved_df, "job_id") == {("3",): 1}
        (scratch_dir,) = set(checkpoint_dir.iterdir()) - existing_paths
        assert PASSWORD not in read_stored_text(scratch_dir)


def test_rerun_after_flush_failure_writes_jobs_exactly_once(
    spark, data_dir, out, monkeypatch
):
    def raise_disk_error(*_):
        raise OSError("disk gone")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(CsvBackup, "append_once", raise_disk_error)
        extraction_run(spark, data_dir, out.path, START)
    assert not published(Path(out.path) / "bulk")

    extraction_run(spark, data_dir, out.path, START + timedelta(hours=1))
    expected = Counter([("1",), ("2",), ("3",)])
    assert to_multiset(CsvBackup(out / "export").read(), "source_job_id") == expected
    assert to_multiset(published(Path(out.path) / "bulk"), "source_uid") == expected
    assert to_multiset(history_table(out).read(), "id") == expected


def test_documents_consumed_by_backend_are_not_republished(spark, data_dir, out):
    extraction_run(spark, data_dir, out.path, START)
    (out / "bulk").publish_as(out / "loaded")
    extraction_run(spark, data_dir, out.path, at(hours=1))
    assert not published(Path(out.path) / "bulk")


def test_concurrent_run_fails_on_commit_conflict(spark, data_dir, out):
    class ConflictingExtraction(Extraction):
        def plan(self, *args):
            run_plan = super().plan(*args)
            extraction_run(spark, data_dir, out.path, at(hours=1))
            return run_plan

    extraction = ConflictingExtraction(spark, data_dir, out)
    with pytest.raises(FileExistsError):
        extraction.run(extraction.validated_entries(), START)
    assert extraction.export.read().count() == 3


def test_strict_run_rejects_invalid_config_before_writing(spark, tmp_path, out):
    data_dir = land(tmp_path / "in", candidate_configs=[entry(keywords=[" "])])
    with pytest.raises(InvalidConfigurationError, match="no_keywords"):
        extraction_run(spark, data_dir, out.path, strict=True)
    assert not out.exists()


def test_tick_without_due_schedules_is_noop(spark, tmp_path, out):
    future_schedules = [
        {"schedule_id": 1, "workflow_id": 1, "next_run_at": "2030-01-01 00:00:00"}
    ]
    assert scheduled_run(
        spark, land(tmp_path / "in", schedules=future_schedules), out.path
    ).isEmpty()
    assert not out.exists()


@pytest.mark.parametrize(
    ("problem", "status", "summary"),
    [
        (RuntimeError("x" * 300), "failed", "x" * 250),
        (KeyboardInterrupt(), "success", INTERRUPTED_NOTE),
    ],
    ids=["failure", "stop"],
)
def test_aborted_tick_is_logged_and_releases_lock(
    spark, data_dir, out, monkeypatch, problem, status, summary
):
    def abort_run(*_):
        assert set(to_multiset(schedule_table(out).read(), "is_running")) == {(1,)}
        assert to_multiset(RunLog(out).table.read(), "status") == {("running",): 1}
        raise problem

    monkeypatch.setattr(Extraction, "run", abort_run)
    with pytest.raises(type(problem)):
        scheduled_run(spark, data_dir, out.path, START)
    assert to_multiset(RunLog(out).table.read(), "status", "error_summary") == {
        (status, summary): 1
    }
    schedules = to_multiset(
        schedule_table(out).read(), "schedule_id", "is_running", "next_run_at"
    )
    assert set(schedules) == {(1, 0, "2025-02-02 00:00:00"), (2, 1, None)}


def test_interrupted_tick_completes_flush_and_logs_job_count(
    spark, data_dir, out, monkeypatch
):
    def interrupt_once(*_):
        monkeypatch.undo()
        raise KeyboardInterrupt

    monkeypatch.setattr(BulkDocuments, "append_once", interrupt_once)
    with pytest.raises(KeyboardInterrupt):
        scheduled_run(spark, data_dir, out.path, START)
    assert len(published(Path(out.path) / "bulk")) == 3
    log_entries = to_multiset(
        RunLog(out).table.read(), "records_processed", "error_summary"
    )
    assert log_entries == {(3, INTERRUPTED_NOTE): 1}


def test_released_schedule_runs_on_next_tick(spark, data_dir, out):
    schedule_release(spark, data_dir, out.path, START, workflow_id=2)
    runs_df = scheduled_run(spark, data_dir, out.path, START)
    assert set(to_multiset(runs_df, "workflow_id", "records_processed")) == {
        (1, 3),
        (2, 0),
    }
    run_metadata = [
        json.loads(row["metadata"]) for row in collect_records(RunLog(out).table.read())
    ]
    assert {metadata["jobs_extracted"]["count"] for metadata in run_metadata} == {3, 0}
    assert scheduled_run(spark, data_dir, out.path, START).isEmpty()


def test_restarted_backfill_rewrites_only_partitions_from_restart_day(
    spark, odd_dir, out
):
    full_backfill = to_multiset(daily_backfill(spark, odd_dir, out.path))
    assert (
        to_multiset(daily_backfill(spark, odd_dir, out.path, from_day=date(2025, 2, 6)))
        == full_backfill
    )
    rewritten_names = (out / "backfill" / "batch=2").names()
    assert (
        min(name for name in rewritten_names if name.startswith("day="))
        == "day=2025-02-06"
    )
