"""Tests that search reports shuffle unskewed cards once and handle hot keys and edge-case rows."""

import re
from collections import Counter
from random import Random

import pytest

from jobsieve.plans.search_yield import search_rollup
from jobsieve.plans.sightings import per_search_limit
from jobsieve.session import configured
from jobsieve.settings import MAX_GROUP_ROWS
from tests.conftest import WATCHED_JOB_KEY, get_executed_plan, plans_written
from tests.support import at, to_multiset, card, group_records, land

SEARCH_LEVELS = ["candidate_id", "keyword", "search_location", "distance"]
SEARCH_KEYS = ["run_id", *SEARCH_LEVELS]


@pytest.fixture(scope="module")
def cards() -> list[dict]:
    """Generate cards sorted by seen_at, with nulls, duplicates, ties, reused IDs and hot keys."""
    rng, rows = Random(1), []
    for card_id in range(400):
        search_fields = {
            "run_id": rng.choice(["run", None]),
            "candidate_id": rng.choice(["ada", None, *"bcdefghi"]),
            "keyword": rng.choice(["Data", "data", "", None]),
            "search_location": rng.choice(["10001", None]),
            "distance": rng.choice([5, 10, None]),
        }
        search_fields = rng.choice(
            [*[search_fields] * 8, {}, dict.fromkeys(search_fields)]
        )
        job_id = rng.choice([None, "7", "07", str(rng.randrange(40))])
        seen_at = rng.choice([None, at(minutes=rng.randrange(9))])
        row = card(card_id, job_id, seen_at=seen_at, **search_fields)
        rows += rng.choice(
            [[row], [row], [row, row], [row, row | {"seen_at": at(days=1)}]]
        )
    return sorted(rows, key=lambda row: (row["seen_at"] or at(days=-1), row["card_id"]))


@pytest.fixture(scope="module")
def data_dir(cards, tmp_path_factory) -> str:
    return land(
        tmp_path_factory.mktemp("cards"), job_cards=Random(2).sample(cards, len(cards))
    )


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    rows = [card(i, str(i % 7), candidate_id=f"c{i % 30}") for i in range(90)]
    return land(tmp_path_factory.mktemp("even"), job_cards=rows)


@pytest.fixture(
    params=[(1, 1000), (3, 45), (3, 0)], ids=["none_hot", "some_hot", "all_hot"]
)
def any_groups_hot(spark, request):
    num_partitions, max_group_rows = request.param
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": num_partitions,
            MAX_GROUP_ROWS.key: max_group_rows,
        },
    ):
        yield


def get_shuffle_keys(spark, job, data_dir: str) -> list[list[str]]:
    """Return the keys of each hash shuffle in the job's plans, including scratch table writes."""
    spark.sparkContext.setLocalProperty(WATCHED_JOB_KEY, "job")
    try:
        with plans_written(spark) as write_plans:
            result_df = job(spark, data_dir)
    finally:
        spark.sparkContext.setLocalProperty(WATCHED_JOB_KEY, None)
    plans = "\n".join([*write_plans["job"], get_executed_plan(result_df)])
    shuffles = re.findall(r"Exchange hashpartitioning(.*)", plans)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_search_rollup_matches_reference_counts(spark, cards, data_dir, any_groups_hot):
    distinct_cards = list({tuple(row.items()): row for row in cards}.values())
    first_cards = [
        rows[0]
        for job_id, rows in group_records(distinct_cards, "attr_id").items()
        if job_id
    ]
    expected = Counter()
    for depth in range(5):
        null_levels = dict.fromkeys(SEARCH_LEVELS[depth:])
        rollup_rows = (
            row | null_levels | {"is_first": row in first_cards}
            for row in distinct_cards
        )
        for group_key, rows in group_records(rollup_rows, *SEARCH_LEVELS).items():
            job_ids = {row["attr_id"] for row in rows} - {None}
            expected[
                depth,
                *group_key,
                len(rows),
                len(job_ids),
                sum(row["is_first"] for row in rows),
            ] = 1
    result_df = search_rollup(spark, data_dir)
    assert (
        to_multiset(result_df, "depth", *SEARCH_LEVELS, "cards", "jobs", "new_jobs")
        == expected
    )


def test_search_rollup_shuffles_by_job_id_only_to_find_first_cards(spark, even_dir):
    shuffles = get_shuffle_keys(spark, search_rollup, even_dir)
    assert [keys for keys in shuffles if "job_id" in keys] == [["job_id"]]


def test_per_search_limit_matches_sequential_reference(
    spark, cards, data_dir, any_groups_hot
):
    expected = Counter()
    for search_key, rows in group_records(cards, *SEARCH_KEYS).items():
        first_cards = [
            job_rows[0]
            for job_id, job_rows in group_records(rows, "attr_id").items()
            if job_id
        ]
        for rank, row in enumerate(first_cards[:3], 1):
            expected[row["card_id"], *search_key, row["attr_id"], rank] = 1
    result_df = per_search_limit(spark, data_dir, limit=3)
    assert to_multiset(result_df, "card_id", *SEARCH_KEYS, "job_id", "turn") == expected


def test_per_search_limit_shuffles_unskewed_search_once(spark, even_dir):
    shuffles = get_shuffle_keys(spark, per_search_limit, even_dir)
    assert [keys for keys in shuffles if "run_id" in keys] == [SEARCH_KEYS]


def test_per_search_limit_partitions_skewed_search_by_job_id(spark, tmp_path):
    skewed_dir = land(tmp_path, job_cards=[card(i, str(i)) for i in range(40)])
    assert [*SEARCH_KEYS, "job_id"] in get_shuffle_keys(
        spark, per_search_limit, skewed_dir
    )
