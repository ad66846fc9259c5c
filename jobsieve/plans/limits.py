"""Per-search and per-location limits on the jobs a run saves.

A search saves at most ``search_limit`` jobs. A location's search radius stops expanding once its
smaller distances have yielded ``location_limit`` jobs. The functions here expect deduplicated
cards with the columns in `LIMIT_INPUT_COLUMNS`.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from jobsieve.operators.components import connected_components
from jobsieve.operators.groups import first_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.running import running_count_if, with_running_aggregates
from jobsieve.plans.cards import LOCATION_KEY, SEARCH_KEY, SEEN_ORDER
from jobsieve.settings import MAX_GROUP_ROWS
from jobsieve.workspace import materialize, materialize_with_count, observe_metrics

LIMIT_COLUMNS = ["search_limit", "location_limit"]
LIMIT_INPUT_COLUMNS = ["job_id", *SEEN_ORDER, *SEARCH_KEY, *LIMIT_COLUMNS]


def _compute_location_stats(
    cards: DataFrame, crowded_only: bool = False
) -> tuple[DataFrame, int]:
    """Return per-location stats with a surrogate key ``place``, and the largest card count.

    With ``crowded_only``, locations with too few cards to exceed a limit are excluded.
    """
    locations = cards.groupBy(*LOCATION_KEY).agg(
        F.min("card_id").alias("place"),
        sort_array(collect_set("distance")).alias("distances"),
        count("*").alias("cards"),
        F.min(least(*LIMIT_COLUMNS)).alias("tightest_limit"),
    )
    if crowded_only:
        locations = locations.where("cards > tightest_limit")
    locations, metrics = observe_metrics(locations, largest=F.max("cards"))
    return materialize(locations), metrics.get["largest"] or 0


def _with_distance_rank(cards: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each card's location key (``place``) and zero-based distance rank there (``ring``).

    ``ring_bits`` is the bit length of the location's highest rank, or 0 if the location limit
    can't be exceeded.
    """
    distance_rank = (array_position("distances", col("distance")) - 1).cast("int")
    can_exceed_limit = col("cards") > col("location_limit")
    rank_bits = when(can_exceed_limit, length(F.bin(size("distances") - 1))).otherwise(
        0
    )
    return lookup_join(cards, locations, LOCATION_KEY, "inner").select(
        "job_id",
        "candidate_id",
        *SEEN_ORDER,
        *LIMIT_COLUMNS,
        "place",
        distance_rank.alias("ring"),
        rank_bits.alias("ring_bits"),
    )


def _count_preceding(
    cards: DataFrame, max_location_rows: int, **conditions: Column
) -> DataFrame:
    """Count the preceding cards that match each named condition.

    ``<name>_in_search`` counts within the card's search, and ``<name>_nearer`` across smaller
    distances in its location.

    Distance ranks form the leaves of a binary tree. At every level, cards in the upper half of a
    node count those in its lower half, which covers each lower rank exactly once. Each card
    therefore takes part in a logarithmic number of running counts, with no self-join. Level 0 is
    the card's own search.
    """
    if max_location_rows <= MAX_GROUP_ROWS.number():
        # Repartition once so that all levels and the final aggregation share one shuffle.
        cards = cards.repartition("place")
    is_search_level = col("level") == 0
    is_upper_half = expr("level > 0 AND shiftright(ring, level - 1) % 2 = 1")
    nodes = cards.withColumn("level", explode(sequence(lit(0), "ring_bits")))
    with_counts = with_running_aggregates(
        nodes.withColumn("node", expr("shiftright(ring, level)")),
        ["place", "level", "node"],
        SEEN_ORDER,
        max_location_rows,
        **{
            name: running_count_if(condition & ~is_upper_half)
            for name, condition in conditions.items()
        },
    )
    return with_counts.groupBy(*cards.columns).agg(
        *(
            F.sum(when(in_scope, col(name)).otherwise(0)).alias(f"{name}_{scope}")
            for name in conditions
            for scope, in_scope in (
                ("in_search", is_search_level),
                ("nearer", is_upper_half),
            )
        )
    )


def _within_limits(prefix: str) -> Column:
    return (col(f"{prefix}_in_search") < col("search_limit")) & (
        col(f"{prefix}_nearer") < col("location_limit")
    )


def find_jobs_over_limit(first_cards: DataFrame) -> DataFrame:
    """Given one card per job, return each ``job_id`` over a limit and that limit as ``verdict``."""
    locations, max_location_rows = _compute_location_stats(
        first_cards, crowded_only=True
    )
    cards = _with_distance_rank(first_cards, locations)
    ranked = with_running_aggregates(
        cards,
        ["place", "ring"],
        SEEN_ORDER,
        max_location_rows,
        earlier=running_count_if(),
    )
    over_search_limit = col("earlier") >= col("search_limit")
    over_location_limit = col("passed_nearer") >= col("location_limit")
    verdict = when(over_search_limit, "search_limit").when(
        over_location_limit, "location_limit"
    )
    with_counts = _count_preceding(ranked, max_location_rows, passed=~over_search_limit)
    return with_counts.select("job_id", verdict.alias("verdict")).dropna()


def apply_limits_sequentially(cards: DataFrame) -> DataFrame:
    """Return the cards a single pass in `SEEN_ORDER` would save, numbered per search in ``turn``.

    A job rejected by a limit stays eligible on later cards, so decisions form dependency chains
    across searches. The first pass resolves, for all locations at once, whatever no pending card
    can change: a card is rejected if the preceding saved cards reach a limit, and saved if it is
    its job's first pending card and is within the limits even when all preceding saved and pending
    cards are counted.

    That resolves only one step of each chain. Locations depend on each other only through shared
    pending jobs, so the rest splits into connected components that later passes process in
    parallel.
    """
    cards = materialize(cards)
    locations, max_location_rows = _compute_location_stats(cards)
    pending = _with_distance_rank(cards, locations)
    columns, saved = pending.columns, pending.limit(0)
    eligible = materialize(
        _with_save_counts(pending, saved, max_location_rows).where(
            _within_limits("sure")
        )
    )
    accepted = first_per_group(eligible, ["job_id"], SEEN_ORDER).where(
        _within_limits("possible")
    )
    saved = newly_saved = materialize(accepted.select(columns))
    while True:
        pending = lookup_join(
            eligible, newly_saved.select("job_id"), ["job_id"], "left_anti"
        )
        pending, pending_count = materialize_with_count(pending.select(columns))
        if not pending_count:
            break
        with_counts = _with_save_counts(pending, saved, max_location_rows)
        evaluated = materialize(
            _resolve_blocks(_assign_blocks(with_counts, pending, pending_count))
        )
        newly_saved = evaluated.where("saved").select(columns)
        eligible = evaluated.where("NOT saved")
        saved = saved.union(newly_saved)

    numbered = with_running_aggregates(
        saved,
        ["place", "ring"],
        SEEN_ORDER,
        max_location_rows,
        earlier=running_count_if(),
    )
    row_number = (col("earlier") + 1).cast("int").alias("turn")
    return numbered.select("job_id", "card_id", "candidate_id", row_number)


def _with_save_counts(
    pending: DataFrame, saved: DataFrame, max_location_rows: int
) -> DataFrame:
    """Add lower (``sure``) and upper (``possible``) bounds on saves preceding each pending card."""
    relevant_saved = lookup_join(
        saved, pending.select("place").distinct(), ["place"], "left_semi"
    )
    cards = pending.withColumn("saved", lit(False)).unionByName(
        relevant_saved.withColumn("saved", lit(True))
    )
    with_counts = _count_preceding(
        cards, max_location_rows, sure=col("saved"), possible=lit(True)
    )
    return with_counts.where(~col("saved"))


def _assign_blocks(
    with_counts: DataFrame, pending: DataFrame, pending_count: int
) -> DataFrame:
    """Add each card's ``component``, ``block`` and its job's first pending card (``first_card``).

    A component too large for one task is split into blocks of consecutive cards.
    """
    earliest = F.min(struct(*SEEN_ORDER, "place"))
    jobs = pending.groupBy("job_id").agg(
        earliest["card_id"].alias("first_card"), earliest["place"].alias("first_place")
    )
    edges = lookup_join(pending, jobs, ["job_id"]).select("place", "first_place")
    components = connected_components(edges.toDF("a", "b")).toDF("place", "component")
    cards = lookup_join(
        lookup_join(with_counts, jobs, ["job_id"]), components, ["place"]
    )
    cards = cards.withColumn("component", coalesce("component", "place"))
    cards = with_running_aggregates(
        cards, ["component"], SEEN_ORDER, pending_count, block=running_count_if()
    )
    return cards.withColumn("block", floor(col("block") / MAX_GROUP_ROWS.number()))


def _resolve_blocks(cards: DataFrame) -> DataFrame:
    """Process each block's cards in order, updating the bounds after every decision.

    Returns the ``saved`` cards and those still pending. The first block of a component is always
    fully resolved; a later block resolves every card that doesn't depend on earlier blocks.
    """

    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def has_capacity(
            card: tuple, search_count: int, nearer_count: int, deltas: Counter
        ) -> bool:
            nearer_count += sum(
                delta for rank, delta in deltas.items() if rank < card.ring
            )
            search_count += deltas[card.ring]
            return (
                search_count < card.search_limit and nearer_count < card.location_limit
            )

        current_block = None
        for batch in batches:
            outcomes = {}
            for card in batch.itertuples():
                if current_block != (card.component, card.block):
                    current_block = (card.component, card.block)
                    saved_job_ids = set()
                    eligible_job_ids = set()
                    lower_deltas = defaultdict(Counter)
                    upper_deltas = defaultdict(Counter)
                if card.card_id == card.first_card:
                    eligible_job_ids.add(card.job_id)
                lower_bounds = (
                    card.sure_in_search,
                    card.sure_nearer,
                    lower_deltas[card.place],
                )
                upper_bounds = (
                    card.possible_in_search,
                    card.possible_nearer,
                    upper_deltas[card.place],
                )
                if card.job_id in saved_job_ids or not has_capacity(
                    card, *lower_bounds
                ):
                    upper_deltas[card.place][card.ring] -= 1
                elif card.job_id in eligible_job_ids and has_capacity(
                    card, *upper_bounds
                ):
                    lower_deltas[card.place][card.ring] += 1
                    saved_job_ids.add(card.job_id)
                    outcomes[card.Index] = True
                else:
                    eligible_job_ids.discard(card.job_id)
                    outcomes[card.Index] = False
            yield batch.loc[list(outcomes)].assign(
                saved=pd.Series(outcomes, dtype=bool)
            )

    partition_keys = ["component", "block"]
    sorted_cards = cards.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, *SEEN_ORDER
    )
    return sorted_cards.mapInPandas(resolve_partition, cards.schema.toNullable())
