"""Greedy per-key throttling with a minimum gap, used for TTL-based deduplication and cooldowns.

Whether a row is accepted depends on the last *accepted* row, not on the previous one, so no
window function can express it.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from jobsieve.functions.times import timestamp_literal, seconds_between
from jobsieve.operators.groups import first_per_group, split_by_size
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.running import RunningMin, RunningSum, with_running_aggregates
from jobsieve.workspace import materialize, observe_metrics


def throttle_per_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    time: str,
    gap: timedelta,
    cap: int | None = None,
) -> DataFrame:
    """Throttle each key's rows in ``order`` and return the accepted ones, numbered in ``turn``.

    Accepts a key's first row, then each row whose ``time`` is at least ``gap`` after the last
    accepted row's, up to ``cap`` rows. Duplicate rows are accepted only once.

    If ``order`` starts with ``time``, the ``suppressed`` column counts the rows dropped between
    each accepted row and the next.
    """
    if gap <= timedelta(0) or (cap is not None and cap < 1):
        raise ValueError("gap and cap must be positive")
    groups = split_by_size(rows, [key])
    accepted = _throttle_small_groups(groups.light, key, order, time, gap, cap)
    if groups.heavy_rows:
        accepted = accepted.unionByName(
            _throttle_skewed_groups(groups.heavy, key, order, time, gap, cap)
        )
    return accepted if order[0] == time else accepted.drop("suppressed")


def drop_within_gap(
    rows: DataFrame, last: DataFrame, key: str, time: str, gap: timedelta
) -> DataFrame:
    """Drop rows less than ``gap`` after their key's time in ``last``, which has one row per key.

    Use this to resume `throttle_per_key` from previously accepted rows. The ``remembered`` column
    flags keys that had one.
    """
    cooldown_ends = last.select(key, (col(time) + lit(gap)).alias("_opens"))
    joined = lookup_join(rows, cooldown_ends, [key]).withColumn(
        "remembered", col("_opens").isNotNull()
    )
    return joined.filter(~col("remembered") | (col(time) >= col("_opens"))).drop(
        "_opens"
    )


def _throttle_small_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    time: str,
    gap: timedelta,
    cap: int | None,
) -> DataFrame:
    """Throttle bounded-size groups by reducing each group's sorted rows to the accepted positions."""
    members = col("members")

    def append_if_eligible(acc: Column, position: Column) -> Column:
        is_eligible = members[position][time] >= members[element_at(acc, -1)][
            time
        ] + lit(gap)
        if cap is not None:
            is_eligible &= size(acc) < cap
        return when(is_eligible, array_append(acc, position)).otherwise(acc)

    def build_records(positions: Column) -> Column:
        def build_record(position: Column, index: Column) -> Column:
            next_position = coalesce(get(positions, index + 1), size(members))
            suppressed = (
                (next_position - position - 1).cast("bigint").alias("suppressed")
            )
            return struct(
                members[position].alias("row"), (index + 1).alias("turn"), suppressed
            )

        return transform(positions, build_record)

    row = struct(*order, *(name for name in rows.columns if name not in (key, *order)))
    groups = rows.groupBy(key).agg(sort_array(collect_list(row)).alias("members"))
    accepted = aggregate(
        sequence(lit(0), size(members) - 1), lit([0]), append_if_eligible, build_records
    )
    return groups.select(key, inline_outer(accepted)).select(
        key, "row.*", "turn", "suppressed"
    )


def _throttle_skewed_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    time: str,
    gap: timedelta,
    cap: int | None,
) -> DataFrame:
    """Throttle skewed groups: find all successors in parallel, then follow them from the first row.

    An accepted row has a later timestamp than every row before it. Its successor is therefore the
    first row at least ``gap`` later, regardless of what was accepted earlier. Among rows sharing a
    timestamp only the first can be accepted, so the timestamp serves as its node id.
    """
    keyed = rows.withColumns({"_key": struct(key), "_at": col(time)})
    nodes = materialize(
        first_per_group(keyed, ["_key", "_at"], order, _rows=count("*"))
    )
    ranked = nodes.select("_key", "_at", "_rows", struct(*order, "_at").alias("_rank"))
    heads = ranked.groupBy("_key").agg(
        F.min("_rank")["_at"].alias("_at"), lit(1).alias("turn")
    )
    chains = _find_successors(ranked, gap).join(heads, ["_key", "_at"], "left")
    accepted = nodes.join(_number_by_pointer_doubling(chains, cap), ["_key", "_at"])
    eligible_count = when(col("turn") == lit(cap), 0).otherwise(col("_due_rows"))
    suppressed = (col("_following") - eligible_count).alias("suppressed")
    return accepted.select(*rows.columns, "turn", suppressed)


def _find_successors(nodes: DataFrame, gap: timedelta) -> DataFrame:
    """Return each node's successor ``_to`` and counts of its subsequent rows.

    ``_following`` counts all subsequent rows, and ``_due_rows`` those at least ``gap`` later. This
    is a forward as-of join: each node emits a probe row at its timestamp plus ``gap``, and one
    reverse scan finds the first node at or after each probe.
    """
    probes = nodes.select("_key", "_at", (col("_at") + lit(gap)).alias("_due"))
    is_probe = col("_due").isNotNull()
    reverse_sort_key = seconds_between(
        coalesce("_due", "_at"), timestamp_literal(datetime(1970, 1, 1))
    )
    merged = nodes.unionByName(probes, allowMissingColumns=True)
    merged = merged.withColumns({"_back": reverse_sort_key, "_probe": is_probe})
    scanned = with_running_aggregates(
        merged,
        ["_key"],
        ["_back", "_probe"],
        _first=RunningMin("_rank"),
        _later=RunningSum("_rows"),
    )
    return scanned.groupBy("_key", "_at").agg(
        F.max(when(is_probe, col("_first._at"))).alias("_to"),
        F.max(col("_later") + col("_rows") - 1).alias("_following"),
        F.max(when(is_probe, col("_later"))).alias("_due_rows"),
    )


def _number_by_pointer_doubling(chains: DataFrame, cap: int | None) -> DataFrame:
    """Number the nodes reachable from each chain's head (``turn`` 1) using pointer doubling.

    After ``n`` iterations the first ``2 ** n`` nodes are numbered, and ``_to`` points that many
    nodes ahead.
    """
    stride = 1
    is_unfinished = col("turn").isNotNull() & col("_to").isNotNull()
    while True:
        chains, metrics = observe_metrics(chains, unfinished=count_if(is_unfinished))
        chains = materialize(chains)
        if not metrics.get["unfinished"] or (cap and stride >= cap):
            return chains.filter(col("turn") <= (cap or stride))
        # Most nodes have no predecessor and are pruned in the first iteration.
        reached = (
            chains.groupBy("_key", "_to")
            .agg(F.min("turn"))
            .toDF("_key", "_at", "_from")
        )
        flagged = chains.join(
            reached.withColumn("_reached", lit(True)), ["_key", "_at"], "left"
        )
        next_hops = chains.select(
            "_key", col("_at").alias("_to"), col("_to").alias("_beyond")
        )
        chains = lookup_join(
            flagged.filter("_reached OR turn > 0"), next_hops, ["_key", "_to"]
        ).select(
            "_key",
            "_at",
            col("_beyond").alias("_to"),
            "_following",
            "_due_rows",
            coalesce("turn", col("_from") + stride).alias("turn"),
        )
        stride *= 2
