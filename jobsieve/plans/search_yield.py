"""Yield metrics by search, distance and keyword, used to tune the search plan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    sort_array,
    when,
)

from jobsieve.functions.text import or_default
from jobsieve.functions.times import whole_seconds_between
from jobsieve.operators.groups import (
    first_per_group,
    repartition_by_keys,
    split_stored_by_size,
)
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.running import running_count_if, with_running_aggregates
from jobsieve.plans.cards import (
    LOCATION_KEY,
    SEARCH_KEY,
    SEEN_ORDER,
    get_identified_cards,
    with_job_id,
)
from jobsieve.plans.configuration import DEFAULT_LOCATION_LIMIT
from jobsieve.plans.screening import read_cards_and_entries
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize, materialize_with_count

# A collector stops paginating a search after this many seconds.
SEARCH_BUDGET_SECONDS = 3600

# Maximum number of keywords on each side of a tile, which bounds the pairing work in one task.
KEYWORDS_PER_TILE = 256

# A rollup group at depth n is keyed by the first n of these columns.
ROLLUP_LEVELS = ["candidate_id", "keyword", "search_location", "distance"]


def count_jobs_per_search(cards: DataFrame) -> DataFrame:
    """Count each search's distinct ``jobs`` and the ``new_jobs`` not seen at a shorter distance."""
    job_distances = with_job_id(cards).groupBy(*LOCATION_KEY, "job_id")
    job_distances = job_distances.agg(collect_set("distance").alias("distances"))
    is_new = col("job_id").isNotNull() & (col("distance") == array_min("distances"))
    searches = job_distances.withColumn("distance", explode("distances")).groupBy(
        *SEARCH_KEY
    )
    return searches.agg(
        count("job_id").alias("jobs"), count_if(is_new).alias("new_jobs")
    )


def flag_needed_searches(cards: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag a search as ``needed`` if shorter distances had not reached the location limit.

    Each window partition holds only one row per distance for a location.
    """
    running_total = F.sum("new_jobs").over(
        Window.partitionBy(*LOCATION_KEY).orderBy("distance")
    )
    searches = count_jobs_per_search(cards).withColumn(
        "jobs_before", running_total - col("new_jobs")
    )
    limits = entries.select("candidate_id", "location_limit")
    limit = or_default("location_limit", DEFAULT_LOCATION_LIMIT)
    return lookup_join(searches, limits, ["candidate_id"]).select(
        *SEARCH_KEY,
        "new_jobs",
        "jobs_before",
        limit.alias("location_limit"),
        (col("jobs_before") < limit).alias("needed"),
    )


def bucket_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the increasing search distances were needed, given the per-location limit."""
    return flag_needed_searches(*read_cards_and_entries(spark, data_dir))


def compute_yield_by_distance(cards: DataFrame) -> DataFrame:
    """Count searches, pages and jobs per distance, and the jobs ``added`` over shorter ones."""
    job_counts = count_jobs_per_search(cards).groupBy("distance")
    job_counts = job_counts.agg(
        count("*").alias("searches"),
        F.sum("jobs").alias("jobs"),
        F.sum("new_jobs").alias("added"),
    )
    page_counts = cards.groupBy("distance").agg(
        count_distinct("page_id").alias("pages")
    )
    added_per_page = (col("added") / col("pages")).alias("added_per_page")
    joined = job_counts.join(page_counts, "distance")
    return joined.select(
        "distance", "searches", "pages", "jobs", "added", added_per_page
    )


def distance_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many postings each wider search distance adds, and its cost in pages."""
    return compute_yield_by_distance(read_table(spark, data_dir, "job_cards"))


def compute_search_durations(cards: DataFrame, budget_seconds: int) -> DataFrame:
    """Compute each search's page count and the ``seconds`` between its first and last card."""
    searches = cards.groupBy(*SEARCH_KEY).agg(
        count_distinct("page_id").alias("pages"),
        F.min("seen_at").alias("started_at"),
        whole_seconds_between(F.min("seen_at"), F.max("seen_at")).alias("seconds"),
    )
    return searches.withColumn("out_of_time", col("seconds") >= budget_seconds)


def search_durations(
    spark: SparkSession, data_dir: str, budget_seconds: int = SEARCH_BUDGET_SECONDS
) -> DataFrame:
    """Report each search's duration and whether it exhausted the pagination time budget."""
    return compute_search_durations(
        read_table(spark, data_dir, "job_cards"), budget_seconds
    )


def _with_first_seen_depth(cards: DataFrame) -> DataFrame:
    """Deduplicate rows and add the minimum depth at which each is its job's first in its group.

    With rows sorted per candidate and job, ``new_from`` is the depth of the first column that
    differs from the previous row. It exceeds the number of `ROLLUP_LEVELS` for later cards of the
    same job within a search.
    """
    order_cols = [*ROLLUP_LEVELS[1:], *SEEN_ORDER]
    job_window = Window.partitionBy("candidate_id", "job_id").orderBy(*order_cols)
    first_seen_depth = when(row_number().over(job_window) == 1, 1)
    for depth, name in enumerate(order_cols, 2):
        first_seen_depth = first_seen_depth.when(
            ~col(name).eqNullSafe(lag(name).over(job_window)), depth
        )
    return cards.withColumn("new_from", first_seen_depth).dropna(subset="new_from")


def _prepare_rollup_rows(cards: DataFrame) -> DataFrame:
    """Apply `_with_first_seen_depth` and add the number of distinct ``cards`` each row represents."""
    groups = split_stored_by_size(cards, ["candidate_id"])
    columns = [*ROLLUP_LEVELS, "job_id", *SEEN_ORDER]
    light_cards = repartition_by_keys(
        with_job_id(groups.light).select(*columns), ["candidate_id"]
    )
    rollup_rows = _with_first_seen_depth(light_cards).withColumn("cards", lit(1))
    if groups.heavy_rows:
        # Pre-aggregate skewed candidates so the window gets only one row per search and job.
        heavy_cards = with_job_id(groups.heavy).select(*columns).distinct()
        heavy_cards = first_per_group(
            heavy_cards, [*ROLLUP_LEVELS, "job_id"], SEEN_ORDER, cards=count("*")
        )
        rollup_rows = rollup_rows.unionByName(_with_first_seen_depth(heavy_cards))
    return rollup_rows


def compute_yield_rollup(cards: DataFrame) -> DataFrame:
    """Count cards, distinct jobs and first-seen jobs at five depths, from grand total to search.

    At each depth a job is attributed to one search in its group, so distinct counts are additive.
    """
    rollup_rows = materialize(_prepare_rollup_rows(cards))
    search_jobs = rollup_rows.filter(col("new_from") <= len(ROLLUP_LEVELS)).dropna(
        subset="job_id"
    )
    first_cards = first_per_group(
        search_jobs.drop("new_from", "cards"), ["job_id"], SEEN_ORDER
    )
    # Union each job's first card as an extra flagged row to avoid joining all cards on job_id.
    first_cards = first_cards.select(*ROLLUP_LEVELS, lit(True).alias("is_first"))
    count_conditions = {"jobs_0": col("is_first")} | {
        f"jobs_{depth}": col("job_id").isNotNull() & (col("new_from") <= depth)
        for depth in range(1, len(ROLLUP_LEVELS) + 1)
    }
    searches = rollup_rows.unionByName(first_cards, allowMissingColumns=True).groupBy(
        *ROLLUP_LEVELS
    )
    searches = searches.agg(
        F.sum("cards").alias("cards"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    depth = len(ROLLUP_LEVELS) - bit_count(grouping_id())
    totals = searches.rollup(*ROLLUP_LEVELS).agg(
        depth.alias("depth"),
        F.sum("cards").alias("cards"),
        get(array(*map(F.sum, count_conditions)), depth).alias("jobs"),
        F.sum("jobs_0").alias("new_jobs"),
    )
    return totals.select("depth", *ROLLUP_LEVELS, "cards", "jobs", "new_jobs")


def search_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals per search, rolled up to location, keyword, candidate and grand total."""
    return compute_yield_rollup(read_table(spark, data_dir, "job_cards"))


def _count_shared_jobs(keyword_jobs: DataFrame, size: int) -> DataFrame:
    """Count the jobs shared by each pair of keywords.

    A promoted job appears under every keyword, so each job's keywords are collected into bounded
    slices, and each pair of slices forms a tile. Identical tiles are aggregated across jobs first,
    so pairs are generated per distinct tile rather than per job, and every generated pair appears
    in the result.
    """
    ranked = with_running_aggregates(
        keyword_jobs, ["job_id"], ["keyword"], size, rank=running_count_if()
    )
    slices = ranked.groupBy("job_id", floor(col("rank") / KEYWORDS_PER_TILE))
    slices = slices.agg(sort_array(collect_list("keyword")))
    left, right = (slices.toDF("job_id", f"slice_{side}", side) for side in "ab")
    tiles = left.join(right, "job_id").filter("slice_a <= slice_b")
    tiles = tiles.groupBy("a", "b").agg(count("*").alias("jobs"))
    return (
        tiles.withColumn("keyword_a", explode("a"))
        .withColumn("keyword_b", explode("b"))
        .filter("keyword_a < keyword_b")
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("jobs").alias("shared"))
    )


def compute_keyword_similarity(cards: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of the job sets for each keyword pair that shares a job."""
    keyword_jobs = get_identified_cards(cards).select("keyword", "job_id").distinct()
    keyword_jobs, row_count = materialize_with_count(keyword_jobs)
    job_counts = keyword_jobs.groupBy("keyword").count()
    pairs = _count_shared_jobs(keyword_jobs, row_count)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            job_counts.toDF(f"keyword_{side}", f"jobs_{side}"),
            [f"keyword_{side}"],
        )
    jaccard = col("shared") / (col("jobs_a") + col("jobs_b") - col("shared"))
    return pairs.select(
        "keyword_a", "keyword_b", "jobs_a", "jobs_b", "shared", jaccard.alias("jaccard")
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant search keywords by the overlap of the postings they return."""
    return compute_keyword_similarity(read_table(spark, data_dir, "job_cards"))
