"""Integration tests for jobs that share state through a common output directory."""

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from jobsieve.cli import main
from jobsieve.plans import delivery
from jobsieve.plans.delivery import extraction_delivery
from jobsieve.plans.extraction import extraction_run
from jobsieve.plans.history import history_cleanup, history_table
from jobsieve.plans.positions import backend_reconcile, position_upsert
from jobsieve.plans.publishing import position_publish
from jobsieve.plans.run_log import ABANDONED_NOTE, RunLog
from jobsieve.plans.schedules import schedule_release
from jobsieve.plans.ticks import read_run_links, scheduled_run
from jobsieve.sinks.tables import AppendTable, Journal
from tests.support import (
    START,
    ExpectedResults,
    at,
    to_multiset,
    card,
    entry,
    create_df,
    group_records,
    land,
    collect_records,
    reported,
    parametrize_runs,
)
from tests.test_extraction import published
from tests.test_limits import apply_limits_sequentially

DAILY_SCHEDULES = [{"schedule_id": 1, "workflow_id": 1}]


def test_extracted_job_is_upserted_published_and_reconciled(spark, tmp_path, out):
    data_dir = land(
        tmp_path / "in", job_cards=[card(1, "7")], candidate_configs=[entry()]
    )
    job_args = spark, data_dir, out.path
    extraction_run(*job_args, START)
    assert to_multiset(backend_reconcile(*job_args), "job_id", "outcome") == {
        ("7", "missing_in_backend"): 1
    }
    assert to_multiset(position_upsert(*job_args), "source_uid", "change") == {
        ("7", "inserted"): 1
    }
    assert to_multiset(position_publish(*job_args), "source_uid", "outcome") == {
        ("7", "published"): 1
    }
    assert to_multiset(backend_reconcile(*job_args), "job_id", "outcome") == {
        ("7", "same"): 1
    }


def test_resumed_extraction_enforces_limit_on_late_cards(spark, tmp_path, out):
    configs = [entry(settings={"total_run_limit": 1})]
    cards = [card(5, "5")]
    data_dir = land(tmp_path / "first", job_cards=cards, candidate_configs=configs)
    extraction_run(spark, data_dir, out.path, START, stop_at=at(hours=1))
    cards += [card(1, "1"), card(2, "2", keyword="Other")]
    data_dir = land(tmp_path / "second", job_cards=cards, candidate_configs=configs)
    assert to_multiset(extraction_run(spark, data_dir, out.path, START), "job_id") == {
        ("2",): 1
    }


def test_corrected_record_is_published_exactly_once(spark, tmp_path, out):
    for i, title in enumerate([" ", " ", "nurse", "nurse"]):
        job = {"id": "1", "job_id": "1", "url": "/1", "title": title}
        data_dir = land(tmp_path / str(i), extracted_jobs=[job])
        result_df = position_publish(spark, data_dir, out.path)
        outcome = "published" if title.strip() else "quarantined"
        assert to_multiset(result_df, "title", "outcome") == {
            (title.strip(), outcome): 1
        }
    assert to_multiset(published(Path(out.path) / "published_positions"), "title") == {
        ("nurse",): 1
    }
    assert AppendTable(out / "quarantined_positions").read().count() == 1


@parametrize_runs("extraction_delivery")
def test_delivery_matches_sequential_extract_upsert_and_reconcile(run, tmp_path):
    card_ids = {row["card_id"] for row in run.expected["extraction_run"]}
    jobs = [row for row in run.expected["card_records"] if row["card_id"] in card_ids]
    initial_positions = run.expected["job_positions"]
    upsert_results = ExpectedResults(
        land(tmp_path / "1", extracted_jobs=jobs, job_positions=initial_positions)
    )
    positions = upsert_results["position_upsert"]
    history = [
        *{row["id"]: row for row in run.expected["history_cleanup"] + jobs}.values()
    ]
    reconcile_results = ExpectedResults(
        land(tmp_path / "2", extracted_jobs=history, job_positions=positions)
    )

    position_columns = [*delivery.DISPLAY_COLUMNS, "updated_at", "change"]
    board_positions = {
        row["source_uid"]: row for row in positions if row["source"] == "board"
    }
    saved_job_ids = {row["job_id"] for row in jobs}
    expected = [
        board_positions.get(row["job_id"], dict.fromkeys(position_columns))
        | row
        | {"saved": row["job_id"] in saved_job_ids}
        for row in reconcile_results["backend_reconcile"]
    ]
    assert to_multiset(run.rows) == to_multiset(
        expected, *sorted(["job_id", "saved", "outcome", *position_columns])
    )
    assert to_multiset(published(run.out_dir / "bulk"), "source_uid") == to_multiset(
        jobs, "job_id"
    )
    assert reported(run.out_dir, run.name)["saved"] == len(saved_job_ids)


def test_delivery_resumes_after_position_upsert_failure(
    spark, tmp_path, out, monkeypatch
):
    def raise_disk_error(*_):
        raise OSError("disk gone")

    data_dir = land(
        tmp_path / "in", job_cards=[card(1, "7")], candidate_configs=[entry()]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(delivery, "upsert_positions", raise_disk_error)
        extraction_delivery(spark, data_dir, out.path, START)
    for saved, change in [(True, "inserted"), (False, "kept")]:
        result_df = extraction_delivery(spark, data_dir, out.path, START)
        assert to_multiset(result_df, "saved", "change", "outcome") == {
            (saved, change, "same"): 1
        }
    assert len(published(Path(out.path) / "bulk")) == 1


@parametrize_runs("incremental_ticks")
def test_incremental_ticks_match_sequential_reference(run):
    entries = {row["candidate_id"]: row for row in run.expected["active_entries"]}
    eligible_card_ids = {row["card_id"] for row in run.expected["title_filter"]}
    eligible_card_ids -= {row["card_id"] for row in run.expected["blocklist_hits"]}
    cards = sorted(run.expected["distinct_cards"], key=lambda row: row["seen_no"])
    cards = [
        row for row in cards if row["job_id"] and row["card_id"] in eligible_card_ids
    ]
    pending_cards = [entries[row["candidate_id"]] | row for row in cards]
    history, expected = {row["id"]: row for row in run.expected["extracted_jobs"]}, []
    logged_runs = run.stored("run_log") if run.expected["schedules"] else []
    for tick_at, runs in sorted(group_records(logged_runs, "started_at").items()):
        runs = {row["workflow_id"]: row for row in runs}
        cutoff = tick_at - timedelta(days=3)
        history = {
            key: row
            for key, row in history.items()
            if (row["date_extracted"] or tick_at) >= cutoff
        }
        known_job_ids = {row["job_id"] for row in history.values()}
        tick_card_ids = {
            c["card_id"]
            for c in pending_cards
            if c["workflow_id"] in runs and c["landed_at"] < tick_at
        }
        new_cards = [
            c
            for c in pending_cards
            if c["card_id"] in tick_card_ids and c["job_id"] not in known_job_ids
        ]
        pending_cards, saved_cards = [
            c for c in pending_cards if c["card_id"] not in tick_card_ids
        ], apply_limits_sequentially(new_cards, False)
        history |= {
            c["job_id"]: c | {"date_extracted": c["seen_at"]} for c in saved_cards
        }
        for workflow_id, workflow_cards in group_records(
            saved_cards, "workflow_id"
        ).items():
            run_fields = (
                tick_at,
                runs[workflow_id]["run_id"],
                runs[workflow_id]["schedule_id"],
            )
            expected += [
                (c["card_id"], *run_fields, link_no)
                for link_no, c in enumerate(workflow_cards, 1)
            ]
    columns = "card_id", "tick_at", "run_id", "schedule_id", "link_no"
    assert to_multiset(run.rows, *columns) == Counter(expected)
    link_columns = "card_id", "job_id", "apply_url"
    assert to_multiset(run.rows, *link_columns) <= to_multiset(
        run.expected["card_apply_urls"], *link_columns
    )


def test_ticks_process_each_card_once_and_log_links_table_path(spark, tmp_path, out):
    cards = [
        card(1, "1"),
        card(2, "2", seen_at=at(days=2)),
        card(3, "1", seen_at=at(days=4.5)),
    ]
    data_dir = land(
        tmp_path / "in",
        job_cards=cards,
        candidate_configs=[entry()],
        schedules=DAILY_SCHEDULES,
    )
    files_by_day = {}
    for day in (1, 3, 4, 5):
        scheduled_run(
            spark, data_dir, out.path, at(days=day), landed_before=at(days=day)
        )
        files_by_day[day] = set(Path(out.path, "history").rglob("*.parquet"))
    assert files_by_day[3] == files_by_day[4]

    card_ids_by_day = {}
    for row in collect_records(RunLog(out).table.read()):
        links_df = spark.read.parquet(
            json.loads(row["metadata"])["jobs_extracted"]["links_table"]
        )
        run_links = collect_records(links_df.filter(links_df.run_id == row["run_id"]))
        card_ids_by_day[(row["started_at"] - START).days] = [
            link["card_id"] for link in run_links
        ]
    assert card_ids_by_day == {1: [1], 3: [2], 4: [], 5: [3]}


def test_next_tick_processes_cards_from_failed_tick(spark, tmp_path, out, monkeypatch):
    def raise_disk_error(*_):
        raise OSError("disk gone")

    cards = [card(1, "1")]
    data_dir = land(
        tmp_path / "in",
        job_cards=cards,
        candidate_configs=[entry()],
        schedules=DAILY_SCHEDULES,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(Journal, "append", raise_disk_error)
        scheduled_run(spark, data_dir, out.path, at(days=1))
    for day in (2, 9):
        scheduled_run(spark, data_dir, out.path, at(days=day))
    assert to_multiset(read_run_links(out), "card_id", "tick_at") == {
        (1, at(days=2)): 1
    }


def test_cleanup_makes_old_versions_expirable_without_rewriting_partitions(
    spark, tmp_path, out, capsys
):
    history = [
        {"id": str(age), "date_extracted": at(hours=-age)} for age in (1, 3, 30, 50)
    ]
    data_dir = land(tmp_path / "in", extracted_jobs=history)
    history_cleanup(spark, data_dir, out.path, START)
    initial_files = set(Path(out.path).rglob("*.parquet"))
    for hours, retained_ids, expirable_versions in [
        (70, ["1"], []),
        (0, ["1"], [2]),
        (99, [], [1, 2, 3]),
    ]:
        cleaned_df = history_cleanup(spark, data_dir, out.path, at(hours=hours))
        assert [row["id"] for row in collect_records(cleaned_df)] == retained_ids
        main(["expirable", "--out-dir", out.path, "--keep", "1"])
        listed_paths = capsys.readouterr().out.split()
        assert listed_paths == [
            f"{out.path}/history/version={n}" for n in expirable_versions
        ]
    assert set(Path(out.path).rglob("*.parquet")) == initial_files


def test_upsert_rewrites_only_affected_day_partitions(out):
    schema = "id string, date_extracted timestamp_ntz"
    table = history_table(out)
    initial_df = create_df(
        [("a", at()), ("b", at()), ("c", at(days=1)), ("d", None)], schema
    )
    table.change(initial_df, datetime.min)
    table.change(initial_df, datetime.min, create_df([("a", at(days=2))], schema))
    assert set(to_multiset(table.read(), "id", "date_extracted")) == {
        ("a", at(days=2)),
        ("b", at()),
        ("c", at(days=1)),
        ("d", None),
    }
    written_partitions = [
        name for name in table.part(2).names() if name.startswith("_day")
    ]
    assert written_partitions == ["_day=2025-02-01", "_day=2025-02-03"]


def test_schedule_release_skips_active_runs_and_fails_abandoned_runs(
    spark, tmp_path, out
):
    schedules = [
        {"schedule_id": n, "workflow_id": n, "is_running": 1} for n in (1, 2, 3)
    ]
    locks = [
        {"lock_id": 1, "schedule_id": 3, "run_id": "landed", "locked_at": at(hours=-6)}
    ]
    runs = [("dead", 1, 1, at(hours=-7)), ("live", 2, 2, at(hours=-1))]
    schema = "run_id string, schedule_id bigint, workflow_id bigint, started_at timestamp_ntz"
    RunLog(out).open(create_df(runs, schema))
    data_dir = land(tmp_path / "in", schedules=schedules, schedule_locks=locks)
    assert to_multiset(
        schedule_release(spark, data_dir, out.path, START), "schedule_id"
    ) == {(1,): 1}
    assert set(
        to_multiset(RunLog(out).table.read(), "run_id", "status", "error_summary")
    ) == {
        ("dead", "failed", ABANDONED_NOTE),
        ("live", "running", None),
    }
