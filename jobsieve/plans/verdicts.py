"""Classify each card in an extraction by the reason it is saved or skipped."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from jobsieve.functions.text import or_default
from jobsieve.functions.times import timestamp_literal
from jobsieve.operators.groups import first_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.plans.cards import RECORD_INPUT_COLUMNS, SEARCH_KEY, SEEN_ORDER
from jobsieve.plans.history import get_retained_job_ids
from jobsieve.plans.limits import (
    LIMIT_INPUT_COLUMNS,
    LIMIT_COLUMNS,
    find_jobs_over_limit,
    apply_limits_sequentially,
)
from jobsieve.plans.screening import (
    eligible_cards,
    read_cards_and_entries,
    with_eligibility,
)
from jobsieve.settings import STORES_AS_OF
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize

# Maps each funnel column to the verdicts it counts.
FUNNEL_STAGES = {
    "inactive": ["inactive"],
    "no_id": ["no_id"],
    "known": ["known"],
    "title_mismatch": ["title_mismatch"],
    "blocked": ["blocked"],
    "duplicate": ["duplicate"],
    "over_limit": LIMIT_COLUMNS,
    "saved": ["saved"],
}


def _read_inputs(
    spark: SparkSession, data_dir: str, now: datetime
) -> tuple[DataFrame, ...]:
    known_ids = get_retained_job_ids(read_table(spark, data_dir, "extracted_jobs"), now)
    return *read_cards_and_entries(spark, data_dir), known_ids


def _classify_first_cards(
    eligible: DataFrame, known_ids: DataFrame, already_saved: DataFrame | None = None
) -> DataFrame:
    """Return each new job's first eligible card, with a ``verdict`` of 'saved' or a limit name."""
    first_cards = first_per_group(eligible, ["job_id"], SEEN_ORDER)
    limit_inputs = first_cards = materialize(
        first_cards.join(known_ids, "job_id", "left_anti")
    )
    if already_saved is not None:
        prioritized = already_saved.withColumn(
            "seen_at", timestamp_literal(datetime.min)
        )
        limit_inputs = first_cards.select(LIMIT_INPUT_COLUMNS).unionByName(prioritized)
    classified = first_cards.join(find_jobs_over_limit(limit_inputs), "job_id", "left")
    return classified.withColumn("verdict", or_default("verdict", "saved"))


def get_saved_cards(
    cards: DataFrame,
    entries: DataFrame,
    known_ids: DataFrame,
    already_saved: DataFrame | None = None,
) -> DataFrame:
    """Return the cards that `judge` classifies as saved, ready for `build_job_records`.

    Cards are deduplicated by job before anything is materialized or joined with the history.
    ``already_saved`` holds the `LIMIT_INPUT_COLUMNS` of cards saved earlier in the run. They count
    toward the limits first, even ahead of a card that was seen earlier but landed later.
    """
    columns = dict.fromkeys(
        [*LIMIT_INPUT_COLUMNS, *RECORD_INPUT_COLUMNS, "workflow_id", "page_id"]
    )
    eligible = eligible_cards(cards, entries).select(*columns)
    if already_saved is not None:
        known_ids = known_ids.union(already_saved.select("job_id"))
    return _classify_first_cards(eligible, known_ids, already_saved).filter(
        col("verdict") == "saved"
    )


def judge(cards: DataFrame, entries: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return one row per distinct card with its ``verdict``: the first failed check, or 'saved'.

    ``known_ids`` holds the distinct job ids in the history. Eligible cards after a job's first are
    duplicates even if a limit rejects that first card; see `sequential_limits` for the alternative.
    """
    screened = with_eligibility(cards, entries)
    screened = materialize(
        screened.select(*LIMIT_INPUT_COLUMNS, "rejection").distinct()
    )
    rejection = col("rejection")
    first_cards = _classify_first_cards(
        screened.filter(rejection.isNull()).drop(rejection), known_ids
    )
    job_verdicts = first_cards.select(
        "job_id", col("card_id").alias("first_card"), "verdict"
    ).unionByName(
        known_ids.withColumn("verdict", lit("known")), allowMissingColumns=True
    )
    verdict = (
        when(rejection.isin("inactive", "no_id"), rejection)
        .when(col("verdict") == "known", "known")
        .when(rejection.isNotNull(), rejection)
        .when(col("card_id") != col("first_card"), "duplicate")
        .otherwise(col("verdict"))
    )
    has_id = col("job_id").isNotNull()
    classified = lookup_join(screened.filter(has_id), job_verdicts, ["job_id"])
    classified = classified.unionByName(
        screened.filter(~has_id), allowMissingColumns=True
    )
    return classified.select("card_id", "job_id", verdict.alias("verdict"), "keyword")


def card_verdicts(
    spark: SparkSession, data_dir: str, now: datetime = STORES_AS_OF
) -> DataFrame:
    """Return an extraction's audit trail: why each card was saved or skipped."""
    return judge(*_read_inputs(spark, data_dir, now)).drop("keyword")


def keyword_funnel(
    spark: SparkSession, data_dir: str, now: datetime = STORES_AS_OF
) -> DataFrame:
    """Return card counts by funnel stage and the save rate for each search keyword."""
    stage_counts = [
        count_if(col("verdict").isin(v)).alias(stage)
        for stage, v in FUNNEL_STAGES.items()
    ]
    classified = judge(*_read_inputs(spark, data_dir, now))
    funnel = classified.groupBy("keyword").agg(count("*").alias("cards"), *stage_counts)
    return funnel.withColumn("save_rate", col("saved") / col("cards"))


def sequential_limits(
    spark: SparkSession, data_dir: str, now: datetime = STORES_AS_OF
) -> DataFrame:
    """Return the cards saved if a job rejected by a limit stays eligible in later searches."""
    cards, entries, known_ids = _read_inputs(spark, data_dir, now)
    eligible = eligible_cards(cards, entries).select(*LIMIT_INPUT_COLUMNS)
    # Limits only tighten within a search, so only a job's first occurrence in it can be saved.
    first_cards = first_per_group(eligible, [*SEARCH_KEY, "job_id"], SEEN_ORDER)
    return apply_limits_sequentially(
        lookup_join(first_cards, known_ids, ["job_id"], "left_anti")
    )
