"""Parse candidates from backend API responses, build search profiles and sync the local cache."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count_if,
    is_variant_null,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from jobsieve.functions import json_values as js
from jobsieve.functions.text import (
    split_comma_separated,
    array_or_default,
    empty_to_null,
    or_default,
    null_to_empty,
)
from jobsieve.functions.times import to_calendar_date
from jobsieve.operators.groups import last_per_group
from jobsieve.plans.configuration import active_entries
from jobsieve.plans.searches import plan_searches
from jobsieve.reporting import report
from jobsieve.session import run_concurrently
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.api import (
    ERROR_TYPES,
    RECORD_ORDER,
    response_counts,
    read_responses,
    unwrap_records,
)
from jobsieve.sources.landed import read_table
from jobsieve.sources.schemas import SCHEMAS
from jobsieve.workspace import materialize, observe_metrics, output_folder

DEFAULT_KEYWORD = "Software Engineer"

# The backend's aliases for each field, in order of precedence.
ZIP_FIELDS = ("zip_code", "zipcode", "candidate.zip_code", "candidate.zipcode")
LOCATION_FIELDS = ("locations", "zipcodes", *ZIP_FIELDS)
KEYWORD_FIELDS = ("keywords", "skills", "candidate.keywords", "candidate.skills")
LOGIN_FIELDS = ("username", "email", "candidate.username", "candidate.email")

KEY = ["candidate_id"]
SYNCED_COLUMNS = ["name", "email", "username", "zipcode"]


def _first_field_text(*fields: str) -> Column:
    return js.as_text(js.get_first_non_empty_field(col("record"), *fields))


def _extract_candidate_records(responses: DataFrame) -> DataFrame:
    return unwrap_records(responses.filter(col("kind") == "candidate"))


def api_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per record in the landed API responses, and report unusable response counts.

    Records can contain passwords, so they are returned but never stored.
    """
    responses = read_responses(spark, data_dir)
    counts = responses.agg(
        *(count.alias(name) for name, count in response_counts().items())
    )
    report(output_folder(spark, out_dir), "api_records", **counts.first().asDict())
    return unwrap_records(responses).withColumn("record", js.as_json(col("record")))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total responses, usable responses and each error type per endpoint and day."""
    error_counts = (
        count_if(col("fault") == error_type).alias(error_type)
        for error_type in ERROR_TYPES
    )
    grouped = read_responses(spark, data_dir).groupBy(
        "endpoint", to_calendar_date("fetched_at").alias("day")
    )
    return grouped.agg(
        F.count("*").alias("answers"), F.count("items").alias("usable"), *error_counts
    )


def build_search_profiles(records: DataFrame) -> DataFrame:
    """Normalize each candidate record to a profile; ``locations`` is empty if it has none."""
    raw_locations = col("places")
    raw_keywords = col("skills")
    flag = col("flag")
    locations = coalesce(
        js.as_string_array(raw_locations),
        array_compact(array(js.as_text(raw_locations))),
    )
    keywords = coalesce(
        js.as_string_array(raw_keywords),
        split_comma_separated(js.as_text(raw_keywords)),
    )
    return records.withColumns(
        {
            "places": js.get_first_non_empty_field(col("record"), *LOCATION_FIELDS),
            "skills": js.get_first_non_empty_field(col("record"), *KEYWORD_FIELDS),
            "flag": js.member(col("record"), "run_extract"),
        }
    ).select(
        *RECORD_ORDER,
        or_default("record_id", "unknown").alias("candidate_id"),
        null_to_empty(
            _first_field_text("full_name", "name", "candidate.full_name")
        ).alias("name"),
        null_to_empty(_first_field_text(*LOGIN_FIELDS)).alias("username"),
        locations.alias("locations"),
        array_or_default(keywords, lit([DEFAULT_KEYWORD])).alias("keywords"),
        when(~is_variant_null(flag), ~js.is_false_or_zero(flag)).alias("run_extract"),
    )


def _concat_list_columns(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns(
        {name: array_join(name, "|") for name in ("locations", "keywords")}
    )


def candidate_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize backend candidate records with varying schemas into search profiles.

    A search requires a location, so records without one are skipped and counted.
    """
    responses = read_responses(spark, data_dir)
    has_location = size("locations") > 0
    profiles, counts = observe_metrics(
        build_search_profiles(_extract_candidate_records(responses)),
        profiles=count_if(has_location),
        skipped_without_location=count_if(~has_location),
    )
    profiles = materialize(profiles)
    report(output_folder(spark, out_dir), "candidate_profiles", **counts.get)
    return _concat_list_columns(profiles.filter(has_location).drop("fetched_at"))


def backend_search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan searches for the backend's candidates, without any manual configuration.

    Uses each candidate's latest profile, which must have an id and a location and not be disabled.
    """
    records = _extract_candidate_records(read_responses(spark, data_dir)).filter(
        col("record_id") != ""
    )
    latest = last_per_group(build_search_profiles(records), KEY, RECORD_ORDER)
    configs = latest.filter(size("locations") > 0).withColumn("config_id", lit(0))
    entries = active_entries(
        configs.to(StructType.fromDDL(SCHEMAS["candidate_configs"]))
    )
    return plan_searches(entries).drop("timespan")


def parse_candidates(responses: DataFrame) -> DataFrame:
    """Parse the fields of each candidate record that has an id, excluding the password."""
    records = _extract_candidate_records(responses).filter(col("record_id") != "")
    email = null_to_empty(_first_field_text("email", "candidate.email"))
    return records.select(
        *RECORD_ORDER,
        col("record_id").alias("candidate_id"),
        or_default(
            _first_field_text("full_name", "candidate.full_name", "name"), "Unknown"
        ).alias("name"),
        email.alias("email"),
        coalesce(_first_field_text("username", "candidate.username"), email).alias(
            "username"
        ),
        null_to_empty(_first_field_text(*ZIP_FIELDS)).alias("zipcode"),
        (~js.is_false_or_zero(js.member(col("record"), "run_extract"))).alias(
            "run_extract"
        ),
    )


def get_latest_candidates(records: DataFrame) -> DataFrame:
    """Return each candidate's latest record, with the earliest fetch time as ``created_at``."""
    latest = last_per_group(
        records, ["candidate_id"], RECORD_ORDER, created_at=F.min("fetched_at")
    )
    return latest.drop(*RECORD_ORDER)


def candidate_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the backend's candidates into the local cache and its marketing flags table.

    Returns the stored candidates with their stored flag. Passwords are never stored.
    """
    out_path = output_folder(spark, out_dir)
    responses, counts = observe_metrics(
        read_responses(spark, data_dir), **response_counts()
    )
    latest = get_latest_candidates(materialize(parse_candidates(responses)))
    cache = read_table(spark, data_dir, "candidate_cache")
    cached = cache.select(*KEY, *SYNCED_COLUMNS, "created_at")
    candidate_table, flag_table = (
        SnapshotTable(out_path / name) for name in ("candidates", "candidate_marketing")
    )
    candidate_merge, flag_merge = run_concurrently(
        spark,
        partial(candidate_table.merge, latest, KEY, SYNCED_COLUMNS, initial=cached),
        partial(flag_table.merge, latest.select(*KEY, "run_extract"), KEY),
    )
    report(out_path, "candidate_sync", **counts.get, **candidate_merge.counts)
    candidates_with_flags = candidate_merge.with_change.join(
        flag_merge.stored, KEY, "left"
    )
    return candidates_with_flags.select(*cached.columns, "run_extract", "change")


def cached_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build search profiles from the local cache, as a fallback when the backend is unavailable.

    Reads the tables that `candidate_sync` wrote to ``out_dir``. Before the first sync, uses the
    landed cache with the flags from the landed API responses.
    """
    out_path = output_folder(spark, out_dir)
    landed_cache = read_table(spark, data_dir, "candidate_cache")
    cache = SnapshotTable(out_path / "candidates").read_or(landed_cache)
    latest = get_latest_candidates(parse_candidates(read_responses(spark, data_dir)))
    flags = SnapshotTable(out_path / "candidate_marketing").read_or(
        latest.select(*KEY, "run_extract")
    )
    profiles = cache.filter(col("zipcode") != "").select(
        "candidate_id",
        null_to_empty("name").alias("name"),
        coalesce(empty_to_null("username"), null_to_empty("email")).alias("username"),
        col("zipcode").alias("locations"),
        lit(DEFAULT_KEYWORD).alias("keywords"),
    )
    return profiles.join(flags, "candidate_id", "left")
