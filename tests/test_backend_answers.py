"""Test the backend API response jobs against a pure-Python reference implementation."""

import json
from collections import Counter
from dataclasses import dataclass
from itertools import product

from jobsieve.plans.candidates import (
    api_records,
    cached_profiles,
    candidate_sync,
    endpoint_health,
)
from jobsieve.sources.api import ERROR_TYPES
from tests.odd_tables import PASSWORD
from tests.support import (
    at,
    to_multiset,
    group_records,
    land,
    reported,
    parametrize_runs,
    read_stored_text,
)

ZIP_FIELDS = "zip_code zipcode c.zip_code c.zipcode"


@dataclass(frozen=True)
class JsonNumber:
    written: str


def parse_json(text: str) -> object:
    return json.loads(text, parse_int=JsonNumber, parse_float=JsonNumber)


def as_text(value: object) -> str | None:
    return value.written if isinstance(value, JsonNumber) else value


def is_zero(value: object) -> bool:
    return isinstance(value, JsonNumber) and float(value.written) == 0


def get_first_non_empty(record: dict, field_paths: str, default: object = "") -> object:
    for path in field_paths.split():
        parent = (record.get("candidate") or {}) if path.startswith("c.") else record
        value = parent.get(path.removeprefix("c."))
        if value not in (None, "", []) and not is_zero(value):
            return as_text(value)
    return default


def extract_items(response: dict) -> list | None:
    content_type = (response["content_type"] or "").lower()
    if response["status_code"] != 200 or "application/json" not in content_type:
        return None
    try:
        payload = parse_json(response["body"] or "")
    except ValueError:
        return None
    if isinstance(payload, dict):
        payload = payload.get(
            "schedules" if response["endpoint"] == "schedules/due" else "data"
        )
    return payload if isinstance(payload, list) else None


def extract_input_records(run, kind: str | None = None) -> list[dict]:
    """Return the records from the run's input API responses, in fetch order."""
    records = [
        {
            "response_id": response["response_id"],
            "pos": pos,
            "kind": (
                "schedule" if response["endpoint"] == "schedules/due" else "candidate"
            ),
            "fetched_at": response["fetched_at"],
            "record_id": as_text(
                item.get("id")
                if item.get("candidate_id") is None
                else item["candidate_id"]
            ),
            "record": item,
        }
        for response in run.expected["api_responses"]
        for pos, item in enumerate(extract_items(response) or [])
        if isinstance(item, dict)
    ]
    records.sort(key=lambda row: (row["fetched_at"], row["response_id"], row["pos"]))
    return [row for row in records if kind in (None, row["kind"])]


def is_enabled(flag: object) -> bool:
    return flag is not False and not is_zero(flag)


@parametrize_runs("api_records")
def test_extracts_records_from_responses(run):
    actual = [row | {"record": parse_json(row["record"])} for row in run.rows]
    assert group_records(actual, "response_id", "pos") == group_records(
        extract_input_records(run), "response_id", "pos"
    )
    unusable_count = sum(
        extract_items(response) is None for response in run.expected["api_responses"]
    )
    assert reported(run.out_dir, "api_records")["unusable_answers"] == unusable_count


@parametrize_runs("endpoint_health")
def test_every_response_is_usable_or_has_one_error_type(run):
    responses = [
        row | {"day": row["fetched_at"].date()} for row in run.expected["api_responses"]
    ]
    by_endpoint_day = group_records(responses, "endpoint", "day")
    assert len(run.rows) == len(by_endpoint_day)
    for row in run.rows:
        daily_responses = by_endpoint_day[row["endpoint"], row["day"]]
        assert (
            row["answers"]
            == len(daily_responses)
            == row["usable"] + sum(row[name] for name in ERROR_TYPES)
        )
        assert row["usable"] == sum(
            extract_items(response) is not None for response in daily_responses
        )


def build_expected_profiles(run) -> list[dict]:
    def to_strings(values: list) -> list[str]:
        return [as_text(value) for value in values if value is not None]

    profiles = []
    for row in extract_input_records(run, "candidate"):
        record = row["record"]
        raw_locations = get_first_non_empty(
            record, f"locations zipcodes {ZIP_FIELDS}", []
        )
        skills = get_first_non_empty(record, "keywords skills c.keywords c.skills", [])
        if isinstance(skills, str):
            skills = [skill.strip() for skill in skills.split(",") if skill.strip()]
        flag = record.get("run_extract", True)
        if locations := to_strings(
            raw_locations if isinstance(raw_locations, list) else [raw_locations]
        ):
            profile = {
                "response_id": row["response_id"],
                "pos": row["pos"],
                "candidate_id": (
                    "unknown" if row["record_id"] is None else row["record_id"]
                ),
                "name": get_first_non_empty(record, "full_name name c.full_name"),
                "username": get_first_non_empty(
                    record, "username email c.username c.email"
                ),
                "locations": "|".join(locations),
                "keywords": "|".join(to_strings(skills) or ["Software Engineer"]),
                "run_extract": None if flag is None else is_enabled(flag),
            }
            profiles.append(profile)
    return profiles


@parametrize_runs("backend_search_plan")
def test_search_plan_uses_latest_profile_per_candidate(run):
    records = extract_input_records(run, "candidate")
    latest_by_id = {
        row["record_id"]: (row["response_id"], row["pos"]) for row in records
    }
    expected = Counter()
    for profile in build_expected_profiles(run):
        key = profile["candidate_id"]
        if key and latest_by_id.get(key) == (profile["response_id"], profile["pos"]):
            dimensions = (
                profile["keywords"].split("|"),
                profile["locations"].split("|"),
                [5, 10, 25, 50],
            )
            searches = product(*dimensions) if profile["run_extract"] else []
            expected.update(
                (key, k, loc.strip(), d) for k, loc, d in searches if k and loc
            )
    assert (
        to_multiset(run.rows, "candidate_id", "keyword", "location", "distance")
        == expected
    )


@parametrize_runs("candidate_profiles")
def test_profiles_use_first_non_empty_field(run):
    profiles = build_expected_profiles(run)
    assert to_multiset(run.rows) == to_multiset(profiles)
    skipped_count = len(extract_input_records(run, "candidate")) - len(profiles)
    assert (
        reported(run.out_dir, "candidate_profiles")["skipped_without_location"]
        == skipped_count
    )


@parametrize_runs("candidate_sync")
def test_candidate_sync_matches_sequential_upserts(run):
    cache = {
        row["candidate_id"]: row | {"run_extract": None, "change": "kept"}
        for row in run.expected["candidate_cache"]
    }
    existing_ids = set(cache)
    for row in extract_input_records(run, "candidate"):
        record, key = row["record"], row["record_id"]
        email = get_first_non_empty(record, "email c.email")
        if key:
            cache.setdefault(
                key, {"candidate_id": key, "created_at": row["fetched_at"]}
            ).update(
                name=get_first_non_empty(
                    record, "full_name c.full_name name", "Unknown"
                ),
                email=email,
                username=get_first_non_empty(record, "username c.username", email),
                zipcode=get_first_non_empty(record, ZIP_FIELDS),
                run_extract=is_enabled(record.get("run_extract")),
                change="updated" if key in existing_ids else "inserted",
            )
    for row in cache.values():
        row.pop("password", None)
    assert to_multiset(run.rows) == to_multiset(cache.values())


@parametrize_runs("cached_profiles")
def test_cached_profiles_use_response_flags_before_first_sync(run):
    records_with_id = [
        row for row in extract_input_records(run, "candidate") if row["record_id"]
    ]
    flags = {
        row["record_id"]: is_enabled(row["record"].get("run_extract"))
        for row in records_with_id
    }
    expected = [
        {
            "candidate_id": row["candidate_id"],
            "name": row["name"] or "",
            "username": row["username"] or row["email"] or "",
            "locations": row["zipcode"],
            "keywords": "Software Engineer",
            "run_extract": flags.get(row["candidate_id"]),
        }
        for row in run.expected["candidate_cache"]
        if row["zipcode"]
    ]
    assert to_multiset(run.rows) == to_multiset(expected)


@parametrize_runs("schedule_sync")
def test_schedule_sync_preserves_existing_run_times_and_locks(run):
    def parse_int(value: object) -> int | None:
        text = as_text(value)
        return int(text) if text and text.lstrip("-").isdigit() else None

    existing = {row["schedule_id"]: row for row in run.expected["schedules"]}
    expected = dict(existing)
    for record in (row["record"] for row in extract_input_records(run, "schedule")):
        if (key := parse_int(record.get("id"))) is not None:
            initial_state = {
                "schedule_id": key,
                "next_run_at": record.get("next_run_at"),
                "last_run_at": record.get("last_run_at"),
                "is_running": parse_int(record.get("is_running")),
            }
            expected[key] = existing.get(key, initial_state) | {
                "workflow_id": parse_int(record.get("workflow_id")),
                "frequency": record.get("frequency"),
                "interval_value": parse_int(record.get("interval_value")),
            }
    assert to_multiset(run.rows) == to_multiset(expected.values())


@parametrize_runs("api_records", "candidate_profiles", "candidate_sync", on=["odd"])
def test_no_password_is_written(run):
    assert PASSWORD not in read_stored_text(run.out_dir)


def answer(response_id: int, body: str) -> dict:
    return {
        "response_id": response_id,
        "fetched_at": at(minutes=response_id),
        "endpoint": "candidates/",
        "status_code": 200,
        "content_type": "application/json",
        "body": body,
    }


def test_preserves_numeric_literals_and_rejects_malformed_json(spark, tmp_path):
    ids_by_body = {
        '[{"id": 1.50}]': "1.50",
        '[{"id": 1e3}]': "1e3",
        '[{"id": 123456789012345678901234567890123456789012}]': "1234567890" * 4 + "12",
        '[{"id": "a\\"1", "n": -0}]': 'a"1',
        '[{"id": 1, "id": 2}]': "2",
    }
    malformed = [
        '[{"id": 1}] [2]',
        '[{"id": 1}],2',
        "[{'id': 1}]",
        '[{"id": 01}]',
        '[{"id": 1},]',
    ]
    responses = [
        answer(n, body) for n, body in enumerate([*ids_by_body, *malformed, "[{1: 2}]"])
    ]
    records_df = api_records(spark, land(tmp_path, api_responses=responses))
    assert set(to_multiset(records_df, "response_id", "record_id")) == set(
        enumerate(ids_by_body.values())
    )


def test_counts_first_error_per_response(spark, tmp_path):
    error_cases = {
        "not_authorised": {"status_code": 403, "content_type": None},
        "other_status": {"status_code": None},
        "not_json": {"content_type": "text/html", "body": "<p>"},
        "broken_json": {"body": "[{}"},
        "no_list": {"body": '{"data": null}'},
    }
    responses = [
        answer(n, "[]") | error_cases[name] | {"endpoint": name}
        for n, name in enumerate(error_cases)
    ]
    health_rows = endpoint_health(
        spark, land(tmp_path, api_responses=responses)
    ).collect()
    assert {row.endpoint: row[row.endpoint] for row in health_rows} == dict.fromkeys(
        ERROR_TYPES, 1
    )


def test_cached_profiles_use_synced_cache(spark, tmp_path, out):
    body = '[{"id": "new", "zip_code": 10001, "email": "new@mail.example", "run_extract": 0}]'
    cache = [{"candidate_id": "old", "zipcode": "90210"}]
    data_dir = land(tmp_path, api_responses=[answer(1, body)], candidate_cache=cache)
    candidate_sync(spark, data_dir, out.path)
    profiles_df = cached_profiles(spark, data_dir, out.path)
    assert set(
        to_multiset(profiles_df, "candidate_id", "locations", "username", "run_extract")
    ) == {
        ("new", "10001", "new@mail.example", False),
        ("old", "90210", "", None),
    }
