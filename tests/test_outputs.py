"""Test the tables, files and metrics that jobs write in addition to the rows they return."""

from tests.support import to_multiset, group_records, reported, parametrize_runs


@parametrize_runs("history_cleanup")
def test_cleanup_reports_kept_and_deleted_counts(run):
    deleted_count = len(run.expected["extracted_jobs"]) - len(run.rows)
    assert reported(run.out_dir, run.name) == {
        "kept": len(run.rows),
        "deleted": deleted_count,
    }


@parametrize_runs("position_upsert")
def test_upsert_reports_change_counts(run):
    change_counts = {
        kind: to_multiset(run.rows, "change")[kind,]
        for kind in ("inserted", "updated", "kept")
    }
    assert reported(run.out_dir, run.name) == change_counts


@parametrize_runs("config_validation")
def test_validation_findings_are_stored_and_counted(run):
    assert to_multiset(run.stored("config_findings")) == to_multiset(run.rows)
    counts = {
        (name,): count
        for name, count in reported(run.out_dir, run.name).items()
        if count
    }
    assert counts == to_multiset(run.rows, "finding")


@parametrize_runs("candidate_scrub")
def test_scrub_redacts_only_password_column(run):
    for table in ("candidate_cache", "candidate_configs"):
        expected = [row | {"password": ""} for row in run.expected[table]]
        assert to_multiset(run.stored(f"scrubbed_{table}")) == to_multiset(expected)


@parametrize_runs("selector_sync", on=["odd"])
def test_rules_are_counted_per_release(run):
    counts = {
        str(row["released_at"]): row["rules"] for row in run.stored("rules_per_release")
    }
    assert counts == {"2025-01-01 00:00:00": 4, "2025-01-02 00:00:00": 5}


@parametrize_runs("apply_queue")
def test_queue_contains_postings_with_apply_action(run):
    to_apply = [row for row in run.rows if row["action"] == "apply"]
    assert to_multiset(run.stored("apply_queue"), "card_id", "turn") == to_multiset(
        to_apply, "card_id", "turn"
    )


@parametrize_runs("backend_reconcile")
def test_jobs_missing_in_backend_are_stored_for_resending(run):
    missing = [row for row in run.rows if row["outcome"] == "missing_in_backend"]
    assert to_multiset(run.stored("jobs_to_resend"), "job_id") == to_multiset(
        missing, "job_id"
    )


@parametrize_runs("dead_letters", on=["sample", "odd"])
def test_dead_letters_include_html_and_are_partitioned_by_reason(run):
    html_by_page_id = {
        page["page_id"]: page["html"] for page in run.expected["result_pages"]
    }
    dead_letters = [
        row | {"html": html_by_page_id.get(row["page_id"])} for row in run.rows
    ]
    assert to_multiset(run.stored("dead_letter_pages")) == to_multiset(dead_letters)
    partitions = {path.name for path in run.out_dir.rglob("reason=*")}
    assert partitions == {"reason=no_apply", "reason=click_failed"}


@parametrize_runs("log_ingest")
def test_every_log_line_is_parsed_or_quarantined(run):
    parsed_line_count = sum(row["line_count"] for row in run.rows)
    assert parsed_line_count + len(run.stored("quarantined_log_lines")) == len(
        run.expected["log_lines"]
    )


@parametrize_runs("log_render")
def test_daily_partitions_contain_lines_in_chronological_order(run):
    event_order = {
        row["event_id"]: row["event_no"] for row in run.expected["distinct_events"]
    }
    for day, rows in group_records(
        sorted(run.rows, key=lambda r: event_order[r["event_id"]]), "day"
    ).items():
        files = sorted(run.out_dir.rglob(f"day={day}/part-*"))
        content = b"".join(file.read_bytes() for file in files).decode()
        assert content == "".join(f"{row['line']}\n" for row in rows)
