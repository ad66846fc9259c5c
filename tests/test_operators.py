"""Test the operators against row-by-row reference implementations on skewed data."""

from collections import Counter
from datetime import timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, when

from jobsieve.functions.words import mark_boundaries, needle
from jobsieve.operators import spacing
from jobsieve.operators.bloom import probe_bloom_filter, build_bloom_filter
from jobsieve.operators.components import connected_components
from jobsieve.operators.groups import (
    first_per_group,
    split_by_size,
    split_stored_by_size,
    top_per_group,
)
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.phrases import find_phrases
from jobsieve.operators.running import (
    RunningLast,
    RunningMin,
    RunningSum,
    with_running_aggregates,
    number_rows,
)
from jobsieve.operators.spacing import throttle_per_key
from jobsieve.operators.upsert import upsert
from jobsieve.session import configured
from jobsieve.settings import MAX_GROUP_ROWS
from jobsieve.workspace import materialize
from tests.support import at, to_multiset, create_df, group_records, collect_records


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(25)}"]),
            row_id,
            at(seconds=10 * rng.randrange(12)),
            rng.choice([None, None, rng.randrange(-9, 9)]),
        )
        for row_id in range(300)
    ]
    return create_df(rows, "key string, id int, time timestamp_ntz, value int")


def collect_sorted_groups(df, order: list[str]) -> dict[object, list[dict]]:
    return group_records(
        sorted(collect_records(df), key=lambda row: [row[name] for name in order]),
        "key",
    )


def test_running_aggregates_use_only_preceding_rows(skewed, any_group_size):
    expected = Counter()
    for rows in collect_sorted_groups(skewed, ["time", "id"]).values():
        for index, row in enumerate(rows):
            preceding = [
                other["value"] for other in rows[:index] if other["value"] is not None
            ]
            expected[
                row["id"],
                sum(preceding),
                (preceding or [None])[-1],
                min(preceding or [None]),
            ] += 1
    aggregates = {
        "total": RunningSum("value"),
        "latest": RunningLast("value"),
        "least": RunningMin("value"),
    }
    assert (
        to_multiset(
            with_running_aggregates(skewed, ["key"], ["time", "id"], **aggregates),
            "id",
            *aggregates,
        )
        == expected
    )


def test_rows_are_numbered_without_gaps(skewed, any_group_size):
    assert all(
        row["id"] == row["n"]
        for row in collect_records(number_rows(skewed, ["id"], "n"))
    )


@pytest.mark.parametrize(
    ("order", "cap"), [(["time", "id"], None), (["time", "id"], 2), (["id"], 9)]
)
def test_throttle_measures_gap_from_last_accepted_row(
    skewed, any_group_size, order, cap
):
    gap, expected = timedelta(seconds=30), []
    for rows in collect_sorted_groups(skewed, order).values():
        accepted = []
        for row in rows:
            if not accepted or (
                row["time"] >= accepted[-1]["time"] + gap and len(accepted) != cap
            ):
                accepted.append(row | {"turn": len(accepted) + 1, "suppressed": 0})
            else:
                accepted[-1]["suppressed"] += 1
        expected += accepted
    throttled_df = throttle_per_key(skewed, "key", order, "time", gap, cap)
    assert ("suppressed" in throttled_df.columns) == (order[0] == "time")
    assert to_multiset(throttled_df, *throttled_df.columns) == to_multiset(
        expected, *throttled_df.columns
    )


def test_throttle_processes_hot_key_in_logarithmic_passes(spark, monkeypatch):
    daily_df = create_df(
        [("hot", at(days=day)) for day in range(365)], "key string, time timestamp_ntz"
    )
    args = (daily_df, "key", ["time"], "time", timedelta(days=3, seconds=1))
    passes = []
    baseline = to_multiset(throttle_per_key(*args))
    monkeypatch.setattr(
        spacing, "materialize", lambda df: passes.append(1) or materialize(df)
    )
    with configured(spark, {MAX_GROUP_ROWS.key: 100}):
        assert to_multiset(throttle_per_key(*args)) == baseline
    assert len(baseline) == 92
    assert len(passes) == 2 + 7


def test_throttle_requires_positive_gap(skewed):
    with pytest.raises(ValueError, match="positive"):
        throttle_per_key(skewed, "key", ["id"], "time", timedelta(0))


def test_split_by_size_isolates_only_large_groups(spark, skewed):
    with configured(spark, {MAX_GROUP_ROWS.key: 20}):
        groups = split_by_size(skewed, ["key"])
    assert set(to_multiset(groups.heavy, "key")) == {("hot",), (None,)}
    assert groups.heavy_rows + groups.light.count() == 300


def test_split_stored_by_size_isolates_groups_causing_task_skew(skewed):
    groups = split_stored_by_size(skewed, ["key"])
    assert set(to_multiset(groups.heavy, "key")) == {("hot",), (None,)}
    assert to_multiset(groups.heavy) + to_multiset(groups.light) == to_multiset(skewed)


def test_salted_top_per_group_matches_reference(skewed):
    groups = collect_sorted_groups(skewed, ["time", "id"]).values()
    expected = Counter(
        (row["id"], n + 1) for rows in groups for n, row in enumerate(rows[:4])
    )
    top_df = top_per_group(skewed, ["key"], ["time", "id"], 4, salt_by="id", salts=5)
    assert to_multiset(top_df, "id", "rank") == expected


def test_first_per_group_preserves_nulls():
    df = create_df(
        [("a", 1, "x"), ("a", None, None)], "key string, turn int, value string"
    )
    first_df = first_per_group(df, ["key"], ["turn"], size=count("*"))
    assert collect_records(first_df) == [
        {"key": "a", "turn": None, "value": None, "size": 2}
    ]


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark):
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    facts_df = spark.range(60_000, numPartitions=6).select(
        join_key, sha2(F.hex("id"), 256)
    )
    lookup_df = (
        spark.range(9_000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("found"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_join_conf):
        joined_df = lookup_join(facts_df, lookup_df, ["key"])
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_upsert_updates_only_specified_columns():
    schema = "key int, kept string, fresh string"
    target_df = create_df(
        [(1, "old", "old"), (2, "old", "old"), (4, None, None)], schema
    )
    updates_df = create_df(
        [(2, "new", None), (3, "new", "new"), (4, "new", "new")], schema
    )
    assert set(
        to_multiset(
            upsert(target_df, updates_df, ["key"], ["fresh"]),
            *target_df.columns,
            "change",
        )
    ) == {
        (1, "old", "old", "kept"),
        (2, "old", None, "updated"),
        (3, "new", "new", "inserted"),
        (4, None, "new", "updated"),
    }


def test_connected_components_of_shuffled_chain_star_and_self_loop():
    chain = Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    labels = dict(connected_components(create_df(edges, "a int, b int")).collect())
    assert labels == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )


def test_connected_components_of_sparse_random_graph():
    rng = Random(7)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(400)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert sorted(
        connected_components(create_df(edges, "a int, b int")).collect()
    ) == sorted(expected)


def test_find_phrases_matches_brute_force_search():
    alphabet = ["a", "b", " ", "+"]
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    texts_df = create_df(zip(texts), "text string").withColumn(
        "marked", mark_boundaries("text")
    )
    phrases_df = texts_df.filter("length(text) IN (1, 2, 3)").select(
        needle(col("text")).alias("needle")
    )
    pairs = product(collect_records(texts_df), collect_records(phrases_df))
    expected = {
        (t["text"], p["needle"]) for t, p in pairs if p["needle"] in t["marked"]
    }
    assert to_multiset(
        find_phrases(texts_df, "marked", phrases_df), "text", "needle"
    ) == Counter(expected)


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("value")
    )
    shards_df = build_bloom_filter(values_df.filter("id < 20000"), "value")
    assert (
        sum(8 * len(shard["words"]) for shard in collect_records(shards_df))
        <= 4 * 20_000
    )
    positives_df = probe_bloom_filter(values_df, "value", shards_df, "maybe").filter(
        "maybe"
    )
    by_membership = to_multiset(
        positives_df.select((col("id") < 20_000).alias("member"))
    )
    assert by_membership[True,] == 20_000
    assert by_membership[False,] <= 200
