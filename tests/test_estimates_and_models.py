"""Test the error bounds of estimates and the quality of models on held-out data."""

import re
from collections import Counter
from datetime import date, timedelta
from statistics import mean

import pytest

from jobsieve.models.application_success import application_success_model
from jobsieve.models.title_families import proposed_title_filters, title_families
from jobsieve.models.title_keywords import suggest_keywords, title_keyword_model, train
from jobsieve.plans.estimates import estimate_jobs_between
from jobsieve.settings import TRAINING_CUTOFF
from jobsieve.sinks.tables import SnapshotTable
from tests.support import (
    at,
    to_multiset,
    card,
    create_df,
    group_records,
    land,
    reported,
    parametrize_runs,
)


def get_sightings(run) -> list[dict]:
    cards = run.expected["distinct_cards"]
    return [row | {"day": row["seen_at"].date()} for row in cards if row["job_id"]]


@parametrize_runs("approx_distinct_jobs")
def test_distinct_job_estimates_are_within_five_percent(run):
    by_keyword_day = group_records(get_sightings(run), "keyword", "day")
    assert to_multiset(run.rows, "keyword", "day") == Counter(by_keyword_day.keys())
    for row in run.rows:
        assert row["cards"] == len(by_keyword_day[row["keyword"], row["day"]])
        for column, window_days in (("day_jobs", 1), ("window_jobs", 3)):
            keys = [
                (row["keyword"], row["day"] - timedelta(offset))
                for offset in range(window_days)
            ]
            exact_count = len(
                {
                    sighting["job_id"]
                    for key in keys
                    for sighting in by_keyword_day.get(key, [])
                }
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


@parametrize_runs("approx_distinct_jobs", on=["sample"])
def test_stored_sketches_support_arbitrary_date_ranges(run):
    start, end = date(2025, 2, 2), date(2025, 2, 11)
    sketches_df = SnapshotTable(run.out / "daily_job_sketches").read()
    in_range = group_records(
        (row for row in get_sightings(run) if start <= row["day"] <= end), "keyword"
    )
    exact_counts = {
        keyword: len(group_records(cards, "job_id"))
        for keyword, cards in in_range.items()
    }
    assert dict(
        estimate_jobs_between(sketches_df, start, end).collect()
    ) == pytest.approx(exact_counts, rel=0.05)


@parametrize_runs("approx_posting_lifetimes")
def test_lifetime_quantile_rank_error_is_within_one_percent(run):
    by_keyword = group_records(get_sightings(run), "keyword")
    assert sorted(row["keyword"] for row in run.rows) == sorted(by_keyword)
    for row in run.rows:
        cards_per_job = group_records(by_keyword[row["keyword"]], "job_id").values()
        times_per_job = [
            [sighting["seen_at"] for sighting in cards] for cards in cards_per_job
        ]
        hours = [
            (max(times) - min(times)).total_seconds() / 3600 for times in times_per_job
        ]
        assert (row["jobs"], row["over_retention"]) == (
            len(hours),
            sum(h > 72 for h in hours),
        )
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_hours"]
            assert estimate in hours
            assert mean(h < estimate for h in hours) <= (percentile + 1) / 100
            assert mean(h <= estimate for h in hours) >= (percentile - 1) / 100


@parametrize_runs("seen_prefilter")
def test_bloom_filter_has_no_false_negatives(run):
    known_ids = {row["job_id"] for row in run.expected["extracted_jobs"]}
    sighting_counts = Counter(row["job_id"] for row in get_sightings(run))
    assert {row["job_id"]: row["sightings"] for row in run.rows} == sighting_counts
    assert all(row["maybe_seen"] for row in run.rows if row["job_id"] in known_ids)
    false_positive_flags = [
        row["maybe_seen"] for row in run.rows if row["job_id"] not in known_ids
    ]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 100 + 5
    stored_bytes = sum(file.stat().st_size for file in run.out_dir.rglob("*.parquet"))
    assert stored_bytes <= 4 * len(known_ids) + 4096


@parametrize_runs("seen_prefilter", on=["sample"])
def test_stored_bloom_filter_can_be_queried_without_spark(run):
    xxhash = pytest.importorskip("xxhash")
    shards = sorted(run.stored("seen_filter"), key=lambda shard: shard["shard"])
    words = [word for shard in shards for word in shard["words"]]
    for row in run.rows:
        word_hash = xxhash.xxh64(row["job_id"].encode(), seed=42)
        bit_hash = xxhash.xxh64_intdigest(
            (1).to_bytes(4, "little"), seed=word_hash.intdigest()
        )
        word = words[int.from_bytes(word_hash.digest(), signed=True) % len(words)]
        assert row["maybe_seen"] == all(
            word >> (bit_hash >> 6 * n & 63) & 1 for n in range(7)
        )


@parametrize_runs("application_success_model")
def test_every_holdout_attempt_gets_a_probability(run):
    holdout = [
        row
        for row in run.expected["apply_attempts"]
        if row["attempted_at"] >= TRAINING_CUTOFF
    ]
    assert to_multiset(run.rows, "attempt_id", "succeeded") == to_multiset(
        holdout, "attempt_id", "succeeded"
    )
    assert all(0 <= row["probability"] <= 1 for row in run.rows)


@parametrize_runs("application_success_model", on=["sample", "larger"])
def test_successes_are_ranked_above_failures(run):
    scores = {
        label: [row["probability"] for row in rows]
        for label, rows in group_records(run.rows, "succeeded").items()
    }
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    ]
    auc = sum(concordance) / len(concordance)
    assert auc >= 0.75
    assert abs(reported(run.out_dir, run.name)["area_under_roc"] - auc) < 0.01


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def train_and_score(
        subdir: str, train_labels: list, holdout_label: bool
    ) -> Counter:
        labels = [*train_labels, holdout_label, holdout_label]
        attempts = [
            {
                "attempt_id": i,
                "attempted_at": at(days=0 if i < len(train_labels) else 20),
                "button_text": "ab"[i % 2],
                "succeeded": label,
            }
            for i, label in enumerate(labels)
        ]
        data_dir = land(tmp_path / subdir, apply_attempts=attempts)
        return to_multiset(
            application_success_model(spark, data_dir), "attempt_id", "probability"
        )

    assert train_and_score("a", [True, False] * 3, True) == train_and_score(
        "b", [True, False] * 3, False
    )
    assert set(train_and_score("unlabelled", [None], True)) == {(1, 0.5), (2, 0.5)}
    assert all(
        probability > 0.5
        for _, probability in train_and_score("one_class", [True, True], False)
    )


@parametrize_runs("title_keyword_model")
def test_every_new_job_gets_three_distinct_training_keywords(run):
    cards = sorted(get_sightings(run), key=lambda row: row["seen_no"])
    train_keywords = {
        row["keyword"] for row in cards if row["seen_at"] < TRAINING_CUTOFF
    }
    first_sightings = [rows[0] for rows in group_records(cards, "job_id").values()]
    titles = {row["card_id"]: row["title"] for row in run.expected["card_fields"]}
    new_jobs = [row for row in first_sightings if row["seen_at"] >= TRAINING_CUTOFF]
    expected = Counter(
        (row["job_id"], titles[row["card_id"]], n)
        for row in new_jobs
        for n in (1, 2, 3)
    )
    assert to_multiset(run.rows, "job_id", "title", "rank") == expected
    for rows in group_records(run.rows, "title").values():
        assert len(to_multiset(rows, "rank", "suggested_keyword")) == 3
        assert len(train_keywords & {row["suggested_keyword"] for row in rows}) == 3


@parametrize_runs("title_keyword_model", on=["larger"])
def test_keyword_model_meets_minimum_hit_rate(run):
    cards = sorted(get_sightings(run), key=lambda row: -row["seen_no"])
    first_keyword_by_job = {row["job_id"]: row["keyword"] for row in cards}
    hits = sum(
        first_keyword_by_job[row["job_id"]] == row["suggested_keyword"]
        for row in run.rows
    )
    hit_rate = hits / len(group_records(run.rows, "job_id"))
    assert reported(run.out_dir, run.name)["hit_rate"] == hit_rate >= 0.6


def test_holdout_cards_do_not_leak_into_keyword_model(spark, tmp_path):
    cards = [
        card(1, "1", keyword="Data"),
        card(2, "2", keyword="Later", seen_at=at(days=20)),
    ]
    suggestions_df = title_keyword_model(spark, land(tmp_path, job_cards=cards))
    assert to_multiset(suggestions_df, "job_id", "suggested_keyword") == {
        ("2", "Data"): 1
    }


@parametrize_runs("title_families")
def test_family_name_matches_its_titles_as_whole_words(run):
    assert len(to_multiset(run.rows, "title")) == len(run.rows)
    for family, rows in group_records(run.rows, "family").items():
        expected_counts = len(rows), sum(row["jobs"] for row in rows)
        assert set(to_multiset(rows, "family_titles", "family_jobs")) == {
            expected_counts
        }
        for title in (row["title"].replace("\n", " ") for row in rows):
            assert re.search(rf"(?i)\b{re.escape(family)}\b", title)


def test_title_families_ignore_seniority_and_qualifiers(spark, tmp_path):
    roles = ["data engineer", "qa engineer", "data analyst", "chef de projet"]
    templates = ["{}"] * 3 + ["senior {}"] * 4 + ["{} ii", "lead {} - payments", "({})"]
    role_by_title = {
        template.format(role): role for role in roles for template in templates
    }
    posted_titles = [template.format(role) for role in roles for template in templates]
    edge_cases = [None, "-", "Unknown", " Engineer"]
    jobs = [
        {"id": str(n), "title": title}
        for n, title in enumerate(posted_titles + edge_cases)
    ]
    actual = to_multiset(
        title_families(spark, land(tmp_path, extracted_jobs=jobs)), "title", "family"
    )
    assert set(actual) == {*role_by_title.items(), ("engineer", "engineer")}


def test_proposes_most_frequent_families_per_candidate(spark, tmp_path):
    saved_titles = [
        ("ada", "cook"),
        ("ada", "tester"),
        ("ada", "Senior Tester"),
        (None, "tester"),
    ]
    jobs = [
        {"id": str(n), "candidate_id": candidate, "title": t}
        for n, (candidate, t) in enumerate(saved_titles)
    ]
    proposals_df = proposed_title_filters(spark, land(tmp_path, extracted_jobs=jobs))
    assert sorted(proposals_df.collect()) == [
        ("ada", 1, "tester", 2),
        ("ada", 2, "cook", 1),
    ]


def test_suggests_relevant_keywords_for_title_with_many_labels():
    examples = [("nurse", f"Nursing {i:03}") for i in range(101)]
    examples += [("java developer", f"Java {i % 3}") for i in range(900)]
    model = train(create_df(examples, "title string, keyword string"))
    suggestions_df = suggest_keywords(model, create_df([("nurse",)], "title string"))
    assert set(to_multiset(suggestions_df, "suggested_keyword")) == {
        (f"Nursing 00{n}",) for n in range(3)
    }
