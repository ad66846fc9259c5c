"""Screen cards against their candidate's title filters and block words."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, size, struct, when

from jobsieve.functions import cards as card
from jobsieve.functions.words import (
    find_first_substring,
    find_first_whole_word,
    prepare_phrases,
)
from jobsieve.operators.columns import with_computed_columns
from jobsieve.operators.groups import first_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.plans.cards import SEEN_ORDER, get_identified_cards, with_job_id
from jobsieve.plans.configuration import read_entries
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize


def read_cards_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the landed cards and the active entries of the landed configuration."""
    return read_table(spark, data_dir, "job_cards"), read_entries(spark, data_dir)


def _with_rules(cards: DataFrame, entries: DataFrame, how: str = "inner") -> DataFrame:
    """Join each card to the screening settings from its candidate's active entry."""
    rules = entries.select(
        "candidate_id",
        "workflow_id",
        "search_limit",
        "location_limit",
        prepare_phrases("title_filters").alias("title_filters"),
        "block_words",
    )
    return lookup_join(cards, rules, ["candidate_id"], how)


def _matched_filter(title_only: bool = False) -> Column:
    """Return the first title filter matching whole words in the card's text, or only its title."""
    text = card.title(card.extract_content_lines()) if title_only else col("card_text")
    return when(size("title_filters") > 0, find_first_whole_word(text, "title_filters"))


def _passes_title_filter(matched_filter: Column) -> Column:
    return matched_filter.isNotNull() | array_size("title_filters").eqNullSafe(0)


def _matched_block_word() -> Column:
    return when(
        size("block_words") > 0, find_first_substring("card_text", "block_words")
    )


def with_eligibility(cards: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``job_id``, the candidate's ``workflow_id`` and limits, and the screening result.

    ``rejection`` is the first applicable reason: 'inactive', 'no_id', 'title_mismatch', 'blocked'.
    A card with no rejection reason is ``eligible``.
    """
    rejection_reason = (
        when(col("title_filters").isNull(), "inactive")
        .when(col("job_id").isNull(), "no_id")
        .when(~_passes_title_filter(_matched_filter()), "title_mismatch")
        .when(_matched_block_word().isNotNull(), "blocked")
    )
    screened = with_computed_columns(
        _with_rules(with_job_id(cards), entries, "left"), rejection=rejection_reason
    )
    is_eligible = col("rejection").isNull()
    return screened.withColumn("eligible", is_eligible).drop(
        "title_filters", "block_words"
    )


def eligible_cards(cards: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the cards `with_eligibility` would mark eligible, filtering early to save work."""
    passes_filters = _matched_block_word().isNull() & _passes_title_filter(
        _matched_filter()
    )
    filtered = _with_rules(cards, entries).filter(passes_filters)
    return get_identified_cards(filtered.drop("title_filters", "block_words"))


def filter_cards_by_title(
    cards: DataFrame, entries: DataFrame, title_only: bool = False
) -> DataFrame:
    """Return the distinct cards that match a title filter or whose active candidate has none."""
    screened = with_computed_columns(
        _with_rules(cards, entries), matched_filter=_matched_filter(title_only)
    )
    filtered = screened.filter(_passes_title_filter(col("matched_filter")))
    return filtered.select("card_id", "candidate_id", "matched_filter").distinct()


def title_filter(
    spark: SparkSession, data_dir: str, title_only: bool = False
) -> DataFrame:
    """Return the cards that pass their candidate's title filters, matching whole words."""
    return filter_cards_by_title(*read_cards_and_entries(spark, data_dir), title_only)


def find_blocked_cards(cards: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct cards containing a block word as a substring, with the first match."""
    screened = with_computed_columns(
        _with_rules(cards, entries), blocked_by=_matched_block_word()
    )
    return screened.select("card_id", "candidate_id", "blocked_by").dropna().distinct()


def blocklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards containing one of their workflow's block words, with the matched word."""
    return find_blocked_cards(*read_cards_and_entries(spark, data_dir))


def get_first_eligible_cards(cards: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each job's first eligible card, with counts of eligible cards and prior rejections."""
    output_cols = [
        "job_id",
        "card_id",
        "candidate_id",
        "keyword",
        "distance",
        "seen_at",
    ]
    screened = with_eligibility(cards, entries).filter(col("job_id").isNotNull())
    screened = materialize(screened.select(*output_cols, "eligible").distinct())
    eligible = screened.filter("eligible")
    first_cards = first_per_group(
        eligible, ["job_id"], SEEN_ORDER, eligible_cards=count("*")
    )
    first_cards = materialize(first_cards)
    sort_key = struct(*SEEN_ORDER)
    accepted_at = first_cards.select("job_id", sort_key.alias("accepted_at"))
    rejection_counts = (
        lookup_join(screened.filter("NOT eligible"), accepted_at, ["job_id"], "inner")
        .filter(sort_key < col("accepted_at"))
        .groupBy("job_id")
        .agg(count("*").alias("rejected_before"))
    )
    joined = first_cards.join(rejection_counts, "job_id", "left").fillna(
        0, ["rejected_before"]
    )
    return joined.select(*output_cols, "eligible_cards", "rejected_before")


def first_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each posting to its first eligible card across all candidates."""
    return get_first_eligible_cards(*read_cards_and_entries(spark, data_dir))
