"""Edge-case tests for each job, using small inputs and hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from jobsieve.catalog import jobs
from jobsieve.plans.run_log import INTERRUPTED_NOTE
from jobsieve.plans.searches import search_urls
from tests.support import at, to_multiset, card, entry, land, collect_records


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def attempt(attempt_id: int, **columns: object) -> dict:
    defaults = {
        "attempt_id": attempt_id,
        "run_id": "run",
        "attempted_at": at(minutes=attempt_id),
    }
    return defaults | {"candidate_id": "ada", "job_id": "1"} | columns


def make_attempt_with_answers(attempt_id: int, *answers: tuple) -> dict:
    return attempt(
        attempt_id, answers=[{"question": q, "answer": a} for q, a in answers]
    )


def event(
    event_id: int, name: str | None, run_id: str = "run", **columns: object
) -> dict:
    return {
        "event_id": event_id,
        "run_id": run_id,
        "ts": at(minutes=event_id),
        "event": name,
    } | columns


def page(page_id: int, **columns: object) -> dict:
    defaults = {"page_id": page_id, "run_id": "run", "keyword": "Data"}
    return defaults | {"fetched_at": at(minutes=page_id)} | columns


def saved(*rows: tuple, columns: str) -> list[dict]:
    return [
        dict(zip(columns.split(), row), id=str(index)) for index, row in enumerate(rows)
    ]


FORM_ANSWER_TABLES = {
    "apply_attempts": [
        make_attempt_with_answers(1, ("Visa?", "no"), ("Visa?", "yes")),
        make_attempt_with_answers(
            2, (None, "skipped"), ("Visa?", "yes"), ("visa?", "")
        ),
        *[make_attempt_with_answers(3, ("Visa?", None))] * 2,
    ]
}
RADIUS_EXPANSION_TABLES = {
    "job_cards": [
        card(1, "1", distance=5),
        *(card(n + 1, str(n), distance=10, page_id=2 + n // 3) for n in (1, 2, 3)),
        card(5, None, distance=25, page_id=4),
    ],
    "candidate_configs": [entry(settings={"jobs_per_location_limit": 2})],
}
NEXT_PAGE_URL = (
    "https://www.jobboard.example/jobs/search/?keywords=Data&location=10001, United States"
    "&f_TPR=r86400&start=50&f_D=5&distance=5&sortBy=DD"
    "&origin=JOB_SEARCH_PAGE_LOCATION_AUTOCOMPLETE&refresh=true&f_T=9"
)

EXAMPLES = {
    "answer_lookup": Example(
        FORM_ANSWER_TABLES,
        "attempt_id pos found stored_answer unchanged",
        [
            (1, 0, False, None, False),
            (1, 1, False, None, False),
            (2, 1, True, "yes", True),
            (2, 2, False, None, False),
            (3, 0, True, "yes", False),
        ],
    ),
    "answer_store": Example(
        FORM_ANSWER_TABLES,
        "question answer attempt_id saves",
        [("Visa?", None, 3, 4), ("visa?", "", 2, 1)],
    ),
    "bucket_gate": Example(
        RADIUS_EXPANSION_TABLES,
        "distance new_jobs jobs_before needed",
        [(5, 1, 0, True), (10, 2, 1, True), (25, 0, 3, False)],
    ),
    "distance_yield": Example(
        RADIUS_EXPANSION_TABLES,
        "distance searches pages jobs added added_per_page",
        [(5, 1, 1, 1, 1, 1.0), (10, 1, 2, 3, 2, 1.0), (25, 1, 1, 0, 0, 0.0)],
    ),
    "country_rules": Example(
        {
            "extracted_jobs": saved(
                *[("10001", "India"), ("560001", "Pune"), (None, "Indianapolis")],
                ("", "Indianapolis"),
                columns="zipcode location",
            )
        },
        "zipcode jobs api_basis api_country table_country search_country agree",
        [
            ("10001", 1, "zip", "USA", "USA", "USA", True),
            ("560001", 1, "default", "USA", "India", "India", False),
            ("", 2, "india", "India", "India", None, True),
        ],
    ),
    "filter_id_cache": Example(
        {
            "result_pages": [
                page(1, url="/?f_TPR=r1&f_T=1%2C2"),
                page(2, url="/?f_T=&f_JT=F"),
                page(3),
                page(4, keyword="data"),
            ]
        },
        "page_id title_ids job_type_ids cached_title_ids cached_job_type_ids",
        [
            (1, "1%2C2", None, None, None),
            (2, None, "F", "1%2C2", None),
            (3, None, None, "1%2C2", "F"),
            (4, None, None, None, None),
        ],
    ),
    "first_accepted": Example(
        {
            "job_cards": [
                card(n, "1", candidate_id=["bo", "ada"][n % 2]) for n in range(1, 5)
            ],
            "candidate_configs": [entry(title_filters=["Nurse"]), entry(2, "bo")],
        },
        "card_id candidate_id eligible_cards rejected_before",
        [(2, "bo", 2, 1)],
    ),
    "keyword_funnel": Example(
        {
            "job_cards": [
                *(card(n, job_id) for n, job_id in enumerate(["1", "2", "3", None])),
                card(4, "4", candidate_id="gone"),
                card(5, "5", card_text="Nurse"),
                card(6, "6", card_text="Data Staffing"),
                card(7, "1", keyword="data"),
            ],
            "candidate_configs": [
                entry(
                    title_filters=["Data"],
                    settings={"total_run_limit": 1, "blacklist_words": "staff"},
                )
            ],
            "extracted_jobs": saved(("3",), columns="job_id"),
        },
        "keyword inactive no_id known title_mismatch blocked duplicate over_limit saved",
        [("Data", 1, 1, 1, 1, 1, 0, 1, 1), ("data", 0, 0, 0, 0, 0, 1, 0, 0)],
    ),
    "next_page_urls": Example(
        {
            "job_cards": [
                card(1, page_start=25, pos=24),
                card(2, distance=10, pos=23),
                card(3, distance=25, page_start=975, pos=24),
            ],
            "candidate_configs": [entry()],
            "result_pages": [page(1, url="/?f_T=9"), page(2)],
        },
        "distance page_start url",
        [(5, 50, NEXT_PAGE_URL)],
    ),
    "page_dedup": Example(
        {
            "job_cards": [
                card(1, "1", pos=9),
                *[card(2, "1")] * 2,
                card(3, "1", page_id=2),
                card(4),
            ]
        },
        "page_id job_id card_id pos shown",
        [(1, "1", 2, 2, 2), (2, "1", 3, 3, 1)],
    ),
    "per_search_limit": Example(
        {"job_cards": [card(0), *(card(n, str(n // 2)) for n in range(2, 40))]},
        "card_id turn",
        [(2 * rank, rank) for rank in range(1, 16)],
    ),
    "plan_coverage": Example(
        {
            "job_cards": [
                card(1),
                card(1),
                card(2, run_id="again"),
                card(3, distance=25),
            ],
            "candidate_configs": [
                entry(locations=["10001", "10001"], distance_miles=10)
            ],
        },
        "distance status runs cards last_seen",
        [
            (5, "covered", 2, 2, at(minutes=2)),
            (10, "no_cards", 0, 0, None),
            (25, "unplanned", 1, 1, at(minutes=3)),
        ],
    ),
    "posting_versions": Example(
        {
            "job_cards": [
                card(n, "1", card_text=t)
                for n, t in enumerate(["A", "", "a", "B", "A"])
            ]
        },
        "version title valid_from valid_to sightings",
        [
            (1, "a", at(), at(minutes=3), 2),
            (2, "b", at(minutes=3), at(minutes=4), 1),
            (3, "a", at(minutes=4), None, 1),
        ],
    ),
    "recent_applied_ids": Example(
        {
            "apply_attempts": [
                attempt(1, attempted_at=at(days=11), succeeded=True),
                attempt(2, attempted_at=at(days=11, microseconds=1)),
                *[attempt(3, attempted_at=at(days=30), succeeded=True)] * 2,
                attempt(4, attempted_at=at(days=12), job_id=None),
            ]
        },
        "job_id attempts successes last_attempt",
        [("1", 2, 1, at(days=30))],
    ),
    "run_applications": Example(
        {
            "apply_attempts": [
                *[attempt(1, candidate_id=None, succeeded=True, proxy_used="a")] * 2,
                attempt(2, succeeded=False, proxy_used="b"),
                attempt(3),
            ]
        },
        "candidate_id completed_at applications_submitted applications_failed proxy_used",
        [("default", at(minutes=3), 1, 1, "b")],
    ),
    "run_log_upsert": Example(
        {
            "run_events": [
                event(1, "job_saved", "broken", schedule_id=5),
                event(2, "run_ok", "broken"),
                event(3, "run_error", "broken", message="x" * 251),
                event(4, "run_interrupted", "stopped"),
                *[event(5, "job_saved", "stopped")] * 2,
                event(6, "job_saved", "open"),
            ],
            "schedules": [{"schedule_id": 5, "workflow_id": 9}],
        },
        "run_id workflow_id status records_processed error_summary",
        [
            ("broken", 9, "failed", 0, "x" * 250),
            ("stopped", None, "success", 1, INTERRUPTED_NOTE),
            ("open", None, "running", None, None),
        ],
    ),
    "scroll_plateau": Example(
        {
            "result_pages": [
                page(1, scroll_heights=[0] * 5, card_counts=[0, 0]),
                page(2, scroll_heights=[9] * 5, card_counts=[7, None, 7, 25]),
                page(3, scroll_heights=[9] * 6, card_counts=[1, 2] * 11),
                page(4),
            ]
        },
        "page_id stuck_step stop_step stop_reason cards_at_stop",
        [
            (1, 5, 2, "stable", 0),
            (2, None, 3, "full", 25),
            (3, 6, 20, "max_steps", 2),
            (4, None, None, None, None),
        ],
    ),
    "search_durations": Example(
        {
            "job_cards": [
                card(0),
                card(60, page_id=2),
                card(1, distance=10),
                card(2, distance=10, seen_at=at(minutes=61, microseconds=-1)),
            ]
        },
        "distance pages seconds out_of_time",
        [(5, 2, 3600, True), (10, 1, 3599, False)],
    ),
    "search_plan": Example(
        {
            "candidate_configs": [
                entry(
                    locations=["TX 78701", "x12345"],
                    settings={"distance_buckets": [9, 99, 5]},
                ),
                entry(2, "bo", distance_miles=3),
            ]
        },
        "candidate_id search_no distance zipcode",
        [
            ("ada", 1, 9, "78701"),
            ("ada", 2, 5, "78701"),
            ("ada", 3, 9, "x12345"),
            ("ada", 4, 5, "x12345"),
            ("bo", 1, 3, "United States"),
        ],
    ),
    "search_rollup": Example(
        {"job_cards": [card(1, "1"), card(1, "1"), card(2, "1", distance=10), card(3)]},
        "depth distance cards jobs new_jobs",
        [
            (4, 5, 2, 1, 1),
            (4, 10, 1, 1, 0),
            *((depth, None, 3, 1, 1) for depth in range(4)),
        ],
    ),
    "session_counters": Example(
        {
            "run_events": [
                *(
                    event(n, e, step="apply")
                    for n, e in enumerate(["failed", "x", "Failed", None])
                ),
                *[event(4, "submitted", step="apply")] * 2,
                event(5, "attempted", step="save"),
            ]
        },
        "attempted submitted skipped failed unknown unknown_names",
        [(0, 1, 0, 1, 3, "Failed|x")],
    ),
    "time_to_apply": Example(
        {
            "job_cards": [card(1, "1"), card(3, "1", keyword="AI"), card(4, "1")],
            "apply_attempts": [attempt(0), attempt(3), attempt(5, candidate_id="bo")],
        },
        "attempt_id sightings card_id keyword wait_seconds",
        [(0, 0, None, None, None), (3, 2, 3, "AI", 120), (5, 0, None, None, None)],
    ),
    "top_companies": Example(
        {
            "extracted_jobs": saved(
                *[(name, name, False) for name in ("e", "d", "c", "b", "a", "Unknown")],
                *[("1", "Z", True), ("1", "Z", False), ("2", " z", False)],
                columns="job_id company is_easy_apply",
            )
        },
        "rank company_name jobs easy_jobs",
        [
            (1, "z", 2, 1),
            (2, "a", 1, 0),
            (3, "b", 1, 0),
            (4, "c", 1, 0),
            (5, "d", 1, 0),
        ],
    ),
    "unseen_jobs": Example(
        {
            "job_cards": [
                card(1, "7"),
                *[card(2, "0")] * 2,
                card(3, "0", candidate_id="bo"),
            ],
            "extracted_jobs": saved(
                ("7", at(days=-400)), (None, None), columns="job_id date_extracted"
            ),
        },
        "job_id sightings candidates first_seen",
        [("0", 2, 2, at(minutes=2))],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    entry_points = jobs()

    def run_job(name: str) -> list[dict]:
        return collect_records(
            entry_points[name](spark, land(base_dir / name, **EXAMPLES[name].tables))
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    _, columns, expected_rows = EXAMPLES[name]
    assert to_multiset(results[name].result(), *columns.split()) == dict.fromkeys(
        expected_rows, 1
    )


def test_search_urls_filter_by_experience_level(spark, tmp_path):
    configs = [
        entry(config_id, name, distance_miles=5) for config_id, name in enumerate("abc")
    ]
    levels = [
        {"config_id": n, "experience_levels": v}
        for n, v in enumerate([[3, None, 1, 3], []])
    ]
    data_dir = land(tmp_path, candidate_configs=configs, candidate_levels=levels)
    urls = dict(
        search_urls(spark, data_dir, by_experience=True).drop("search_no").collect()
    )
    assert "&start=0&f_E=1,3&f_D=5&" in urls["a"]
    assert urls["b"] == urls["c"] == urls["a"].replace("&f_E=1,3", "")
