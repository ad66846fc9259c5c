"""Deduplicate posting sightings per page, per search, against history and over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    struct,
)

from jobsieve.functions.times import ONE_MICROSECOND, to_calendar_date
from jobsieve.operators.groups import (
    first_per_group,
    repartition_by_keys,
    split_stored_by_size,
    top_per_group,
)
from jobsieve.operators.running import (
    RunningLast,
    running_count_if,
    with_running_aggregates,
)
from jobsieve.operators.spacing import throttle_per_key
from jobsieve.plans.cards import (
    SEARCH_KEY,
    SEEN_ORDER,
    get_identified_cards,
    with_fields,
)
from jobsieve.settings import RETENTION_DAYS
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_table, read_tables
from jobsieve.workspace import output_folder

POSTINGS_PER_SEARCH = 15


def sightings(cards: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the card id, job id, timestamp and ``extra_cols`` of distinct cards with a job id."""
    return (
        get_identified_cards(cards)
        .select("card_id", "job_id", "seen_at", *extra_cols)
        .distinct()
    )


def deduplicate_per_page(cards: DataFrame) -> DataFrame:
    """Keep each job's topmost card per page, with the job's occurrence count on that page."""
    page_cards = (
        get_identified_cards(cards)
        .select("card_id", "job_id", "page_id", "pos")
        .distinct()
    )
    return first_per_group(
        page_cards, ["page_id", "job_id"], ["pos", "card_id"], shown=count("*")
    )


def page_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one card per posting and result page, with the posting's occurrence count."""
    return deduplicate_per_page(read_table(spark, data_dir, "job_cards"))


def _limit_jobs_per_search(cards: DataFrame, limit: int) -> DataFrame:
    first_cards = first_per_group(cards, [*SEARCH_KEY, "job_id"], SEEN_ORDER)
    top_jobs = top_per_group(first_cards, SEARCH_KEY, SEEN_ORDER, limit)
    return top_jobs.select("card_id", *SEARCH_KEY, "job_id", col("rank").alias("turn"))


def get_first_jobs_per_search(cards: DataFrame, limit: int) -> DataFrame:
    """Return the first card for each of a search's first ``limit`` jobs, ranked in ``turn``.

    Non-skewed searches are shuffled once. Skewed ones are partitioned by job first, then reduced.
    """
    groups = split_stored_by_size(cards, SEARCH_KEY)
    columns = [*SEARCH_KEY, "job_id", *SEEN_ORDER]
    top_jobs = _limit_jobs_per_search(
        repartition_by_keys(
            get_identified_cards(groups.light).select(*columns), SEARCH_KEY
        ),
        limit,
    )
    if groups.heavy_rows:
        top_jobs = top_jobs.unionByName(
            _limit_jobs_per_search(
                get_identified_cards(groups.heavy).select(*columns), limit
            )
        )
    return top_jobs


def per_search_limit(
    spark: SparkSession, data_dir: str, limit: int = POSTINGS_PER_SEARCH
) -> DataFrame:
    """Return each search's first ``limit`` postings, not counting ads or duplicates."""
    return get_first_jobs_per_search(read_table(spark, data_dir, "job_cards"), limit)


def find_jobs_not_in_history(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Return the jobs missing from ``history``, aggregating cards by job before the anti join."""
    by_job = sightings(cards, "candidate_id").groupBy("job_id")
    job_stats = by_job.agg(
        count("*").alias("sightings"),
        count_distinct("candidate_id").alias("candidates"),
        F.min("seen_at").alias("first_seen"),
    )
    return job_stats.join(history.select("job_id").distinct(), "job_id", "left_anti")


def unseen_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that appear on cards but not in the history table."""
    return find_jobs_not_in_history(
        *read_tables(spark, data_dir, "job_cards", "extracted_jobs")
    )


def compute_daily_growth(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Compute daily counts of jobs seen, new jobs and cumulative known jobs."""
    daily_jobs = get_identified_cards(cards).select(
        "job_id", to_calendar_date("seen_at").alias("day")
    )
    historical_jobs = history.filter(col("job_id") != "").select(
        "job_id", lit(None).alias("day")
    )
    # History rows have a null day, so they sort first. In both windows, each partition holds at
    # most one row per day.
    is_new = row_number().over(Window.partitionBy("job_id").orderBy("day")) == 1
    return (
        daily_jobs.unionByName(historical_jobs)
        .distinct()
        .withColumn("is_new", is_new)
        .groupBy("day")
        .agg(count("*").alias("jobs"), count_if("is_new").alias("added"))
        .withColumn("set_size", F.sum("added").over(Window.orderBy("day")))
        .filter(col("day").isNotNull())
    )


def seen_set_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact cumulative count of distinct job ids by day, across history and cards."""
    return compute_daily_growth(
        *read_tables(spark, data_dir, "job_cards", "extracted_jobs")
    )


def deduplicate_with_ttl(cards: DataFrame, ttl: timedelta) -> DataFrame:
    """Keep each job's first card and any seen more than ``ttl`` after its last accepted card.

    ``suppressed`` counts the duplicates dropped within each accepted card's TTL.
    """
    accepted = throttle_per_key(
        sightings(cards), "job_id", SEEN_ORDER, "seen_at", ttl + ONE_MICROSECOND
    )
    acceptance_no = col("turn").alias("acceptance")
    return accepted.select("card_id", "job_id", "seen_at", acceptance_no, "suppressed")


def ttl_accept(
    spark: SparkSession, data_dir: str, days: int = RETENTION_DAYS
) -> DataFrame:
    """Deduplicate postings with a TTL of ``days``, after which a posting is accepted again."""
    return deduplicate_with_ttl(
        read_table(spark, data_dir, "job_cards"), timedelta(days=days)
    )


def build_job_versions(cards: DataFrame) -> DataFrame:
    """Build SCD Type 2 job versions from consecutive cards with equal title, company and location."""
    parsed_cards = with_fields(get_identified_cards(cards)).filter(
        col("title") != "unknown"
    )
    content = struct("title", "company", "location").alias("content")
    distinct_cards = parsed_cards.select("job_id", *SEEN_ORDER, content).distinct()
    indexed = with_running_aggregates(
        distinct_cards,
        ["job_id"],
        SEEN_ORDER,
        offset=running_count_if(),
        previous=RunningLast("content"),
    )

    # Version boundaries fall before each card whose content changed and after a job's last card.
    has_changed = ~col("content").eqNullSafe(col("previous"))
    version_starts = indexed.filter(has_changed).drop("previous", "card_id")
    end_offsets = indexed.groupBy("job_id").agg(count("*").alias("offset"))
    boundaries = with_running_aggregates(
        version_starts.unionByName(end_offsets, allowMissingColumns=True),
        ["job_id"],
        ["offset"],
        version=running_count_if(),
        start=RunningLast(struct("content", "seen_at", "offset")),
    )
    return boundaries.filter("version > 0").select(
        "job_id",
        col("version").cast("int"),
        "start.content.*",
        col("start.seen_at").alias("valid_from"),
        col("seen_at").alias("valid_to"),
        (col("offset") - col("start.offset")).alias("sightings"),
    )


def posting_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each posting's versions, which would otherwise be lost when history rows are replaced."""
    table = SnapshotTable(output_folder(spark, out_dir) / "posting_versions")
    return table.write(build_job_versions(read_table(spark, data_dir, "job_cards")))
