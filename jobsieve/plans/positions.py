"""Map saved jobs to backend position records, and upsert and reconcile the position table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from jobsieve.folders import Folder
from jobsieve.functions import places
from jobsieve.functions.cards import UNKNOWN
from jobsieve.functions.text import empty_to_null, normalise, or_default, null_to_empty
from jobsieve.functions.times import timestamp_literal
from jobsieve.functions.urls import authority, resolve_apply_url, classify_apply_url
from jobsieve.operators.groups import first_per_group, last_per_group
from jobsieve.plans.history import read_history
from jobsieve.reporting import report
from jobsieve.settings import BOARD_SOURCE, DEFAULT_COUNTRY, STORES_AS_OF
from jobsieve.sinks.tables import MergeResult, SnapshotTable
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize, output_folder

POSITION_KEY = ["source", "source_uid"]

# The only columns an upsert updates on an existing position; the rest may have manual edits.
REFRESHED_COLUMNS = ["status", "updated_at", "job_url_type"]

SAVED_ORDER = ["date_extracted", "id"]


def position_fields(whole_words: bool = False) -> list[Column]:
    """Build the fourteen fields of a position record from the columns of a history row."""
    location = normalise(null_to_empty("location"))
    zipcode = null_to_empty("zipcode")
    country_basis = places.infer_country_basis(zipcode, location, whole_words)
    job_url = resolve_apply_url("apply_url", "url")
    return [
        normalise(or_default("title", UNKNOWN)).alias("title"),
        normalise(or_default("company", UNKNOWN)).alias("company_name"),
        location.alias("location"),
        places.city(location).alias("city"),
        places.state(location).alias("state"),
        places.resolve_position_zip(zipcode, location).alias("zip"),
        places.resolve_published_country(country_basis, DEFAULT_COUNTRY.text()).alias(
            "country"
        ),
        job_url.alias("job_url"),
        job_url.alias("apply_url"),
        lit(BOARD_SOURCE.text()).alias("source"),
        null_to_empty("job_id").alias("source_uid"),
        null_to_empty("job_id").alias("source_job_id"),
        lit("open").alias("status"),
        classify_apply_url("apply_url", "is_easy_apply").alias("job_url_type"),
    ]


def position_records(
    spark: SparkSession, data_dir: str, whole_words: bool = False
) -> DataFrame:
    """Convert saved jobs to backend position records, with city, state, zip and country.

    With ``whole_words``, country names only match whole words, so Indianapolis is not India.
    """
    jobs = read_table(spark, data_dir, "extracted_jobs")
    return jobs.select("id", *position_fields(whole_words))


def url_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each saved apply URL as job board, applicant tracking system or company site."""
    return read_table(spark, data_dir, "extracted_jobs").select(
        "id",
        authority("apply_url").alias("authority"),
        classify_apply_url("apply_url", "is_easy_apply").alias("job_url_type"),
    )


def compare_country_rules(jobs: DataFrame) -> DataFrame:
    """Return each rule's country per zip code and location, and whether the rules agree."""
    zipcode = col("zipcode")
    location = col("location")
    grouped = jobs.fillna("", ["zipcode", "location"]).groupBy(zipcode, location)
    countries = {
        "api_country": places.resolve_published_country(
            col("api_basis"), DEFAULT_COUNTRY.text()
        ),
        "table_country": places.table_country(zipcode),
        "search_country": places.search_country(zipcode),
    }
    return (
        grouped.agg(count("*").alias("jobs"))
        .withColumn("api_basis", places.infer_country_basis(zipcode, location))
        .withColumns(countries)
        .withColumn("agree", least(*countries) == greatest(*countries))
    )


def country_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the countries derived for bulk documents, the position table and searches."""
    return compare_country_rules(read_table(spark, data_dir, "extracted_jobs"))


def build_position_rows(jobs: DataFrame, now: datetime) -> DataFrame:
    """Build one position table row per saved job from its earliest record and latest URL type."""
    classified = jobs.filter(col("job_id") != "").withColumn(
        "link_type", classify_apply_url("apply_url", "is_easy_apply")
    )
    latest_url_type = max_by("link_type", struct(*SAVED_ORDER))
    location = null_to_empty("location")
    zipcode = null_to_empty("zipcode")
    return first_per_group(
        classified, ["job_id"], SAVED_ORDER, job_url_type=latest_url_type
    ).select(
        lit(BOARD_SOURCE.text()).alias("source"),
        col("job_id").alias("source_uid"),
        or_default("title", UNKNOWN).alias("title"),
        or_default("company", UNKNOWN).alias("company_name"),
        location.alias("location"),
        places.city(location).alias("city"),
        places.state(location).alias("state"),
        zipcode.alias("zip"),
        places.table_country(zipcode).alias("country"),
        coalesce(empty_to_null("apply_url"), null_to_empty("url")).alias("job_url"),
        lit("open").alias("status"),
        timestamp_literal(now).alias("created_at"),
        timestamp_literal(now).alias("updated_at"),
        "job_url_type",
    )


def position_table(out: Folder) -> SnapshotTable:
    """Return the position table, shared by all jobs that use the same output folder."""
    return SnapshotTable(out / "positions")


def upsert_positions(
    jobs: DataFrame, data_dir: str, out: Folder, now: datetime
) -> MergeResult:
    """Upsert history rows into the stored position table, which is seeded from the landed table."""
    landed = read_table(out.spark, data_dir, "job_positions")
    return position_table(out).merge(
        build_position_rows(jobs, now), POSITION_KEY, REFRESHED_COLUMNS, landed
    )


def position_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = STORES_AS_OF,
) -> DataFrame:
    """Upsert saved jobs as positions, reopening existing ones and setting their ``updated_at``."""
    out = output_folder(spark, out_dir)
    merge_result = upsert_positions(read_history(out, data_dir), data_dir, out, now)
    report(out, "position_upsert", **merge_result.counts)
    return merge_result.with_change


def reconcile(jobs: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare each job's latest history row (``job``) with its backend position."""
    saved_jobs = jobs.filter(col("job_id") != "").select(
        "job_id", struct("*").alias("job")
    )
    latest_jobs = last_per_group(
        saved_jobs, ["job_id"], [f"job.{name}" for name in SAVED_ORDER]
    )
    backend_positions = positions.filter(col("source") == BOARD_SOURCE.text()).select(
        col("source_uid").alias("job_id"),
        struct("title", "company_name", "status").alias("position"),
    )

    def fields_match(left: str, right: str) -> Column:
        return normalise(null_to_empty(f"job.{left}")) == normalise(
            null_to_empty(f"position.{right}")
        )

    outcome = (
        when(col("position").isNull(), "missing_in_backend")
        .when(col("job").isNull(), "backend_only")
        .when(
            fields_match("title", "title") & fields_match("company", "company_name"),
            "same",
        )
        .otherwise("differs")
    )
    return latest_jobs.join(backend_positions, "job_id", "full").select(
        "job_id",
        outcome.alias("outcome"),
        col("position.status").alias("backend_status"),
        "job",
    )


def reconcile_store(data_dir: str, out: Folder) -> DataFrame:
    """Run `reconcile` on the stored history and positions, and write missing jobs for resending."""
    positions = position_table(out).read_or(
        read_table(out.spark, data_dir, "job_positions")
    )
    reconciled = reconcile(read_history(out, data_dir), positions)
    is_missing = col("outcome") == "missing_in_backend"
    reconciled = materialize(reconciled.withColumn("job", when(is_missing, col("job"))))
    SnapshotTable(out / "jobs_to_resend").write(
        reconciled.filter(is_missing).select("job.*")
    )
    return reconciled.drop("job")


def backend_reconcile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the history with the backend, and write jobs the backend lacks for resending."""
    return reconcile_store(data_dir, output_folder(spark, out_dir))
