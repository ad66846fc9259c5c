"""Listings of saved jobs: newest first, by company, and matched to candidates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    lit,
    posexplode_outer,
    row_number,
    when,
)

from jobsieve.functions.text import null_to_empty
from jobsieve.functions.urls import ATS, EASY_APPLY
from jobsieve.functions.words import mark_boundaries, needle
from jobsieve.operators.groups import first_per_group, top_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.phrases import find_phrases
from jobsieve.plans.configuration import read_entries
from jobsieve.plans.positions import position_fields
from jobsieve.settings import CARDS_PER_PAGE, LAST_RESULT
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize

NEWEST_POSTINGS = 15
TOP_COMPANIES = 5


def _newest_first(tie_breaker: str) -> list[Column]:
    return [desc_nulls_last("date_extracted"), asc(tie_breaker)]


def paginate_jobs(jobs: DataFrame) -> DataFrame:
    """Assign ``page``, ``page_start`` and ``pos`` to each candidate's newest `LAST_RESULT` rows."""
    listings = jobs.select("id", "candidate_id", "date_extracted")
    ranked = top_per_group(
        listings, ["candidate_id"], _newest_first("id"), LAST_RESULT, salt_by="id"
    )
    offset = col("rank") - 1
    pos = offset % CARDS_PER_PAGE
    return ranked.select(
        "id",
        "candidate_id",
        (floor(offset / CARDS_PER_PAGE) + 1).cast("int").alias("page"),
        (offset - pos).alias("page_start"),
        pos.alias("pos"),
    )


def page_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each candidate's saved jobs, newest first, matching the job board's pagination."""
    return paginate_jobs(read_table(spark, data_dir, "extracted_jobs"))


def get_latest_jobs(jobs: DataFrame, limit: int) -> DataFrame:
    """Return the latest row for each of the ``limit`` newest jobs.

    The limit is applied before ranking, so only those rows reach the unpartitioned window.
    """
    output_columns = ["title", "company", "url", "date_extracted"]
    valid_jobs = jobs.filter((col("job_id") != "") & col("date_extracted").isNotNull())
    latest = top_per_group(valid_jobs, ["job_id"], _newest_first("id"), 1)
    order = _newest_first("job_id")
    rank = row_number().over(Window.orderBy(*order))
    return (
        latest.orderBy(*order)
        .limit(limit)
        .select("job_id", rank.alias("rank"), *output_columns)
    )


def newest_postings(
    spark: SparkSession, data_dir: str, limit: int = NEWEST_POSTINGS
) -> DataFrame:
    """Return the most recently saved distinct postings."""
    return get_latest_jobs(read_table(spark, data_dir, "extracted_jobs"), limit)


def get_top_companies(jobs: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` named companies by distinct job count per country and state."""
    company_keys = ["country", "state", "company_name"]
    records = jobs.filter(col("job_id") != "").select(*position_fields())
    per_job = (
        records.filter(~col("company_name").isin("", "unknown"))
        .groupBy(*company_keys, "source_uid")
        .agg(
            bool_or(col("job_url_type") == ATS).alias("ats"),
            bool_or(col("job_url_type") == EASY_APPLY).alias("easy"),
        )
    )
    companies = per_job.groupBy(*company_keys).agg(
        count("*").alias("jobs"),
        count_if("ats").alias("ats_jobs"),
        count_if("easy").alias("easy_jobs"),
    )
    ranked = top_per_group(
        companies, ["country", "state"], [desc("jobs"), "company_name"], limit
    )
    return ranked.select(*company_keys, "rank", "jobs", "ats_jobs", "easy_jobs")


def top_companies(
    spark: SparkSession, data_dir: str, limit: int = TOP_COMPANIES
) -> DataFrame:
    """Return the top companies by postings per country and state, with counts by apply method."""
    return get_top_companies(read_table(spark, data_dir, "extracted_jobs"), limit)


def match_jobs_to_candidates(
    entries: DataFrame, jobs: DataFrame, limit: int
) -> DataFrame:
    """Return each entry's newest ``limit`` jobs whose title matches one of its filters.

    A job in a candidate's top N is also in the top N for its title and for each filter it matches.
    Every step therefore prunes to the top N, which avoids joining candidates to the full history.
    """
    order = _newest_first("id")
    filters = posexplode_outer("title_filters").alias("preference", "phrase")
    # Candidates without filters get an empty search term, which matches every title.
    search_term = when(col("phrase").isNull(), "").otherwise(needle(col("phrase")))
    candidate_filters = materialize(
        entries.select("candidate_id", filters).withColumn("needle", search_term)
    )

    listings = jobs.select(
        "id", "date_extracted", null_to_empty("title").alias("title")
    )
    per_title = top_per_group(listings, ["title"], order, limit)
    titles = per_title.select(
        "id", "date_extracted", mark_boundaries("title").alias("marked")
    )
    titles = materialize(titles)
    matches = find_phrases(titles, "marked", candidate_filters.select("needle"))
    wildcard_matches = (
        titles.drop("marked").orderBy(*order).limit(limit).withColumn("needle", lit(""))
    )
    per_filter = (
        top_per_group(matches, ["needle"], order, limit)
        .drop("rank")
        .unionByName(wildcard_matches)
    )

    candidate_matches = lookup_join(
        candidate_filters, per_filter, ["needle"], "inner"
    ).drop("needle")
    # A candidate has at most `limit` rows per filter, so deduplication and ranking share a shuffle.
    candidate_matches = candidate_matches.repartition("candidate_id")
    deduplicated = first_per_group(
        candidate_matches, ["candidate_id", "id"], ["preference"]
    )
    ranked = top_per_group(deduplicated, ["candidate_id"], order, limit)
    return ranked.select(
        "candidate_id", "id", "rank", col("phrase").alias("matched_filter")
    )


def candidate_job_matches(
    spark: SparkSession, data_dir: str, limit: int = NEWEST_POSTINGS
) -> DataFrame:
    """Return each active candidate's newest matching saved jobs, regardless of who found them."""
    jobs = read_table(spark, data_dir, "extracted_jobs")
    return match_jobs_to_candidates(read_entries(spark, data_dir), jobs, limit)
