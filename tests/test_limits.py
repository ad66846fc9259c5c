"""Test limits combined with deduplication against a sequential reference implementation."""

from collections import Counter, defaultdict

from jobsieve.plans.cards import LOCATION_KEY
from jobsieve.plans.verdicts import sequential_limits
from tests.support import (
    ExpectedResults,
    to_multiset,
    card,
    entry,
    group_records,
    land,
    parametrize_runs,
)

POST_FILTER_OUTCOMES = ("duplicate", "search_limit", "location_limit", "saved")


def get_eligible_cards(expected: ExpectedResults) -> list[dict]:
    """Return cards that pass history and filters, joined to their candidate config, by `seen_no`."""
    verdicts = {row["card_id"]: row["verdict"] for row in expected["card_verdicts"]}
    entries = {row["candidate_id"]: row for row in expected["active_entries"]}
    cards = sorted(expected["distinct_cards"], key=lambda row: row["seen_no"])
    eligible = [
        row for row in cards if verdicts[row["card_id"]] in POST_FILTER_OUTCOMES
    ]
    return [entries[row["candidate_id"]] | row for row in eligible]


def apply_limits_sequentially(
    cards: list[dict], cut_jobs_stay_available: bool
) -> list[dict]:
    saved = []
    seen_job_ids = set()
    distances_by_location = defaultdict(list)
    for row in cards:
        distances = distances_by_location[tuple(row[name] for name in LOCATION_KEY)]
        search_count = distances.count(row["distance"])
        nearer_count = sum(distance < row["distance"] for distance in distances)
        if row["job_id"] in seen_job_ids:
            continue
        within_limits = (
            search_count < row["search_limit"] and nearer_count < row["location_limit"]
        )
        if within_limits:
            saved.append(row | {"turn": search_count + 1})
        if within_limits or not cut_jobs_stay_available:
            seen_job_ids.add(row["job_id"])
            distances += [row["distance"]] * (search_count < row["search_limit"])
    return saved


@parametrize_runs("sequential_limits")
def test_sequential_limits_match_reference(run):
    saved = apply_limits_sequentially(
        get_eligible_cards(run.expected), cut_jobs_stay_available=True
    )
    assert to_multiset(run.rows) == to_multiset(
        saved, "candidate_id", "card_id", "job_id", "turn"
    )


def test_sequential_limits_resolve_chained_dependencies(
    spark, tmp_path, any_group_size
):
    # Each search is limited to one job, and which one it saves depends on the previous search.
    cards = [
        card(3 * search + offset, str(job), keyword=f"k{search}")
        for search in range(12)
        for offset, job in enumerate([max(search - 1, 0), search, search + 1])
    ]
    configs = [entry(settings={"total_run_limit": 1})]
    saved_df = sequential_limits(
        spark, land(tmp_path, job_cards=cards, candidate_configs=configs)
    )
    assert set(to_multiset(saved_df, "card_id")) == {
        (0,),
        *((3 * search + 1,) for search in range(1, 12)),
    }


@parametrize_runs("scheduled_run")
def test_scheduled_run_evaluates_cards_across_due_workflows(run):
    due = {
        row["workflow_id"]: row
        for row in run.expected["due_schedules"]
        if not row["locked"]
    }
    next_runs = {
        row["schedule_id"]: row["next_run_at"]
        for row in run.expected["schedule_advance"]
    }
    cards = [
        row for row in get_eligible_cards(run.expected) if row["workflow_id"] in due
    ]
    saved = group_records(
        apply_limits_sequentially(cards, cut_jobs_stay_available=False), "workflow_id"
    )
    expected = Counter()
    for workflow_id, schedule in due.items():
        easy_apply_flags = [
            ("Easy Apply" in (row["card_text"] or ""))
            for row in saved.get(workflow_id, [])
        ]
        counts = (
            len(easy_apply_flags),
            easy_apply_flags.count(True),
            easy_apply_flags.count(False),
        )
        schedule_id = schedule["schedule_id"]
        expected[
            schedule_id, workflow_id, "success", next_runs[schedule_id], *counts
        ] += 1
    count_columns = ["records_processed", "easy_apply_count", "non_easy_apply_count"]
    actual = to_multiset(
        run.rows, "schedule_id", "workflow_id", "status", "next_run_at", *count_columns
    )
    assert actual == expected
    assert len({row["run_id"] for row in run.rows}) == len(due)
