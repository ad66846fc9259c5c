"""Tests for the required content of documents, reports and orderings with no fixed exact output."""

import json
from datetime import datetime
from itertools import combinations, product

from jobsieve.plans import search_yield
from jobsieve.plans.configuration import active_entries, read_configs, read_entries
from jobsieve.plans.listings import page_numbers
from jobsieve.plans.screening import title_filter
from jobsieve.plans.searches import random_combos
from jobsieve.session import configured
from jobsieve.settings import DEFAULT_BLOCK_WORDS, DEFAULT_DISTANCE, DEFAULT_KEYWORDS
from tests.support import (
    at,
    to_multiset,
    card,
    entry,
    group_records,
    land,
    collect_records,
    parametrize_runs,
    read_stored_text,
)


def group_cards_by_run(run) -> dict[str, list[dict]]:
    return group_records(
        sorted(run.expected["distinct_cards"], key=lambda row: row["seen_no"]), "run_id"
    )


def get_distinct_in_order(cards: list[dict], column: str) -> list[str]:
    return list(dict.fromkeys(row[column] for row in cards))


@parametrize_runs("run_result_documents")
def test_result_documents_list_first_link_per_job(run):
    links_by_card = {row["card_id"]: row for row in run.expected["card_apply_urls"]}
    cards_by_run = group_cards_by_run(run)
    assert sorted(row["run_id"] for row in run.rows) == sorted(cards_by_run)
    for row in run.rows:
        cards = cards_by_run[row["run_id"]]
        job_links = [
            links_by_card[card_row["card_id"]]
            for card_row in cards
            if card_row["job_id"]
        ]
        jobs = [job_rows[0] for job_rows in group_records(job_links, "job_id").values()]
        easy_count = sum(job["how"] == "easy" for job in jobs)
        counts = {
            "easy_apply_count": easy_count,
            "non_easy_apply_count": len(jobs) - easy_count,
        }
        urls = [job["apply_url"] for job in jobs]
        keywords = get_distinct_in_order(cards, "keyword")
        list_fields = {"links": "\n".join(urls), "keywords_used": "|".join(keywords)}
        assert row == row | counts | list_fields | {"job_count": len(jobs)}

        document = json.loads(row["document"])
        timestamps = [
            datetime.fromisoformat(document.pop(name))
            for name in ("start_time", "end_time")
        ]
        assert timestamps == [cards[0]["seen_at"], cards[-1]["seen_at"]]
        assert document == {
            "date_run": f"{timestamps[0]:%Y-%m-%d}",
            "run_parameters_used": {"run_id": row["run_id"]},
            "keywords_used": keywords,
            "jobs_extracted": {"count": len(jobs), "links": urls} | counts,
        }


@parametrize_runs("run_report")
def test_run_reports_include_all_run_details(run):
    def format_lines_by_run(
        name: str, sort_column: str, template: str
    ) -> dict[str, str]:
        rows_by_run = group_records(
            sorted(run.expected[name], key=lambda row: row[sort_column]), "run_id"
        )
        return {
            run_id: "\n".join(template.format(**row) for row in rows)
            for run_id, rows in rows_by_run.items()
        }

    metrics_by_run = {row["run_id"]: row for row in run.expected["run_metrics"]}
    retries = format_lines_by_run("retries_by_step", "rank", "{step} {retries}")
    errors = format_lines_by_run("last_errors", "turn", "[{step}] {message}")
    cards_by_run = group_cards_by_run(run)
    stored_text = read_stored_text(run.out_dir)
    assert sorted(row["run_id"] for row in run.rows) == sorted(metrics_by_run)
    for row in run.rows:
        metrics, cards = metrics_by_run[row["run_id"]], cards_by_run.get(
            row["run_id"], []
        )
        expected_fields = {
            "started": str(metrics["started_at"])[:19],
            "ended": str(metrics["completed_at"] or "In Progress")[:19],
            "keywords": ", ".join(get_distinct_in_order(cards, "keyword")) or "None",
            "locations": ", ".join(get_distinct_in_order(cards, "search_location"))
            or "None",
            "retries": retries.get(row["run_id"], ""),
            "recent_errors": errors.get(row["run_id"], ""),
        }
        assert row == row | expected_fields
        assert all(
            text in row["report"]
            for text in (metrics["candidate_id"], *expected_fields.values())
        )
        assert f"Jobs saved: {metrics['jobs_saved']} " in " ".join(
            row["report"].split()
        )
        assert row["report"] in stored_text


@parametrize_runs("random_combos")
def test_combos_are_distinct_configured_pairs_numbered_consecutively(run):
    combos_by_candidate = group_records(run.rows, "candidate_id")
    for active_entry in run.expected["active_entries"]:
        pairs = set(product(active_entry["keywords"], active_entry["locations"]))
        rows = combos_by_candidate.pop(active_entry["candidate_id"], [])
        assert len(rows) == min(len(pairs), 501)
        assert len(rows) == len(pairs & set(to_multiset(rows, "keyword", "location")))
        assert sorted(row["turn"] for row in rows) == list(range(1, len(rows) + 1))
    assert not combos_by_candidate


def test_combo_sampling_is_uniform_and_deterministic_per_seed(spark, tmp_path):
    configs = [entry(i, f"c{i}", keywords=list("abcd")) for i in range(2000)]
    data_dir = land(tmp_path, candidate_configs=configs)
    baseline, same_seed, other_seed = (
        collect_records(random_combos(spark, data_dir, seed, 1)) for seed in (1, 1, 2)
    )
    assert to_multiset(baseline) == to_multiset(same_seed) != to_multiset(other_seed)
    assert all(420 < count < 580 for count in to_multiset(baseline, "keyword").values())


def test_pagination_stops_at_board_result_limit(spark, tmp_path):
    jobs = [{"id": f"{i:04}", "date_extracted": at(days=-i)} for i in range(1100)]
    paginated_rows = collect_records(
        page_numbers(spark, land(tmp_path, extracted_jobs=jobs)).orderBy("id")
    )
    assert len(paginated_rows) == 1000
    assert to_multiset(paginated_rows[-1:], "id", "page", "page_start", "pos") == {
        ("0999", 40, 975, 24): 1
    }


def test_keyword_overlap_pairs_keywords_across_tiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search_yield, "KEYWORDS_PER_TILE", 3)
    cards = [card(i, "7", keyword=keyword) for i, keyword in enumerate("abcdefgh")]
    overlap_df = search_yield.keyword_overlap(spark, land(tmp_path, job_cards=cards))
    expected = {(*pair, 1): 1 for pair in combinations("abcdefgh", 2)}
    assert to_multiset(overlap_df, "keyword_a", "keyword_b", "shared") == expected


def test_title_only_filter_ignores_other_card_text(spark, tmp_path):
    cards = [
        card(1, card_text="Promoted\nAI Lead\nAcme"),
        card(2, card_text="Cook\nAI Foods"),
    ]
    data_dir = land(
        tmp_path, job_cards=cards, candidate_configs=[entry(title_filters=["AI"])]
    )
    assert set(to_multiset(title_filter(spark, data_dir), "card_id")) == {(1,), (2,)}
    assert set(
        to_multiset(title_filter(spark, data_dir, title_only=True), "card_id")
    ) == {(1,)}


def test_session_defaults_apply_only_to_unset_workflow_settings(spark, tmp_path):
    overrides = {"distance_miles": 10, "default_keywords": "Own", "blacklist_words": ""}
    configs = [
        entry(1, "ada", keywords=[]),
        entry(2, "bo", keywords=[], settings=overrides),
    ]
    defaults = {
        DEFAULT_DISTANCE.key: 25,
        DEFAULT_KEYWORDS.key: "A,B",
        DEFAULT_BLOCK_WORDS.key: "x",
    }
    with configured(spark, defaults):
        entries_df = read_entries(spark, land(tmp_path, candidate_configs=configs))
    resolved_df = entries_df.orderBy("config_id").select(
        "max_distance", "keywords", "block_words"
    )
    assert resolved_df.collect() == [(25, ["A", "B"], ["x"]), (10, ["Own"], [])]


def test_null_run_extract_flag_is_inactive_unless_active_by_default(spark, tmp_path):
    configs_df = read_configs(
        spark, land(tmp_path, candidate_configs=[entry(run_extract=None)])
    )
    assert active_entries(configs_df).isEmpty()
    assert not active_entries(configs_df, active_by_default=True).isEmpty()
