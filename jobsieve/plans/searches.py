"""Plan a run's searches and compare the plan with the collected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_add,
    when,
    xxhash64,
)

from jobsieve.functions.places import extract_postal_code
from jobsieve.functions.urls import build_search_url
from jobsieve.operators.groups import top_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.plans.cards import SEARCH_KEY
from jobsieve.plans.configuration import read_entries
from jobsieve.plans.pages import get_latest_filter_ids
from jobsieve.settings import CARDS_PER_PAGE, LAST_RESULT
from jobsieve.sources.landed import read_table, read_tables

MAX_COMBOS = 501


def plan_searches(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each active entry into searches, numbered by keyword, then location, then distance."""
    searches = (
        entries.select("*", posexplode("keywords").alias("keyword_no", "keyword"))
        .select("*", posexplode("locations").alias("location_no", "location"))
        .select("*", posexplode("distances").alias("distance_no", "distance"))
    )
    pair_index = col("keyword_no") * size("locations") + col("location_no")
    return searches.select(
        "candidate_id",
        (pair_index * size("distances") + col("distance_no") + 1).alias("search_no"),
        "keyword",
        "location",
        "distance",
        coalesce(extract_postal_code("location"), "location").alias("zipcode"),
        "timespan",
        *extra_cols,
    )


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active candidate's ordered searches: keywords x locations x distances."""
    return plan_searches(read_entries(spark, data_dir)).drop("timespan")


def _read_entries_with_levels(
    spark: SparkSession, data_dir: str, by_experience: bool
) -> DataFrame:
    """Read the active entries, optionally with their sorted, distinct experience ``levels``."""
    entries = read_entries(spark, data_dir)
    if not by_experience:
        return entries.withColumn("levels", lit(None).cast("array<int>"))
    levels = sort_array(array_distinct("experience_levels")).alias("levels")
    candidate_levels = read_table(spark, data_dir, "candidate_levels").select(
        "config_id", levels
    )
    return entries.join(candidate_levels, "config_id", "left")


def search_urls(
    spark: SparkSession, data_dir: str, by_experience: bool = False
) -> DataFrame:
    """Build the URL of the first result page for each planned search.

    With ``by_experience``, a search is filtered to the experience levels of its candidate's entry.
    """
    url_params = map(col, ("keyword", "location", "timespan", "distance"))
    url = build_search_url(*url_params, experience_levels=col("levels"))
    searches = plan_searches(
        _read_entries_with_levels(spark, data_dir, by_experience), "levels"
    )
    return searches.select("candidate_id", "search_no", url.alias("url"))


def get_pages_to_fetch(
    cards: DataFrame, pages: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the next page for active candidates' searches whose last landed page was full."""
    last_positions = cards.groupBy(*SEARCH_KEY).agg(
        F.max(struct("page_start", "pos")).alias("last")
    )
    next_pages = last_positions.filter(col("last.pos") >= CARDS_PER_PAGE - 1).select(
        *SEARCH_KEY, try_add("last.page_start", lit(CARDS_PER_PAGE)).alias("page_start")
    )
    next_pages = next_pages.filter(col("page_start") < LAST_RESULT)
    settings = entries.select("candidate_id", "timespan", "levels")
    active_pages = lookup_join(next_pages, settings, ["candidate_id"], "inner")
    url = build_search_url(
        *map(col, ("keyword", "search_location", "timespan", "distance")),
        start=col("page_start"),
        experience_levels=col("levels"),
        title_ids=col("title_ids"),
        job_type_ids=col("job_type_ids"),
    )
    pages_with_filters = lookup_join(
        active_pages, get_latest_filter_ids(pages), ["run_id", "keyword"]
    )
    return pages_with_filters.select(*SEARCH_KEY, "page_start", url.alias("url"))


def next_page_urls(
    spark: SparkSession, data_dir: str, by_experience: bool = False
) -> DataFrame:
    """Build the URLs, including filter ids, for resuming searches that stopped on a full page."""
    cards, pages = read_tables(spark, data_dir, "job_cards", "result_pages")
    return get_pages_to_fetch(
        cards, pages, _read_entries_with_levels(spark, data_dir, by_experience)
    )


def sample_combos(entries: DataFrame, seed: int, limit: int) -> DataFrame:
    """Sample up to ``limit`` keyword-location pairs per entry, ordered by a seeded hash."""
    pairs = entries.withColumn("keyword", explode(array_distinct("keywords"))).select(
        "candidate_id",
        "keyword",
        explode(array_distinct("locations")).alias("location"),
    )
    sort_hash = xxhash64(
        lit(seed).cast("bigint"), "candidate_id", "keyword", "location"
    )
    sampled = top_per_group(
        pairs, ["candidate_id"], [sort_hash, "keyword", "location"], limit
    )
    return sampled.select(
        "candidate_id", col("rank").alias("turn"), "keyword", "location"
    )


def random_combos(
    spark: SparkSession, data_dir: str, seed: int = 0, limit: int = MAX_COMBOS
) -> DataFrame:
    """Return each candidate's keyword-location pairs in a reproducible random order."""
    return sample_combos(read_entries(spark, data_dir), seed, limit)


def compute_search_coverage(planned: DataFrame, cards: DataFrame) -> DataFrame:
    """Reconcile planned searches with those that returned cards, giving each a ``status``."""
    join_keys = ["candidate_id", "keyword", "location", "distance"]
    actual = (
        cards.withColumnRenamed("search_location", "location")
        .select(*join_keys, "run_id", "card_id", "seen_at")
        .distinct()
        .groupBy(*join_keys)
        .agg(
            count_distinct("run_id").alias("runs"),
            count("*").alias("cards"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    expected = planned.select(*join_keys).distinct().withColumn("planned", lit(True))
    status = (
        when(col("planned").isNull(), "unplanned")
        .when(col("cards") == 0, "no_cards")
        .otherwise("covered")
    )
    joined = expected.join(actual, join_keys, "full").fillna(0, ["runs", "cards"])
    return joined.select(
        *join_keys, status.alias("status"), "runs", "cards", "last_seen"
    )


def plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plan coverage, flagging planned searches with no cards and unplanned searches."""
    planned = plan_searches(read_entries(spark, data_dir))
    return compute_search_coverage(planned, read_table(spark, data_dir, "job_cards"))
