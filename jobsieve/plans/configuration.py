"""Resolve, validate and redact the manually maintained candidate configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    exists,
    inline,
    lit,
    lower,
    nullifzero,
    size,
    struct,
    transform,
    when,
)

from jobsieve.functions.text import (
    split_comma_separated,
    drop_empty_items,
    is_blank,
    array_or_default,
    empty_to_null,
    or_default,
    null_to_empty,
    strip,
)
from jobsieve.operators.groups import first_per_group
from jobsieve.reporting import report
from jobsieve.settings import (
    DEFAULT_BLOCK_WORDS,
    DEFAULT_DISTANCE,
    DEFAULT_KEYWORDS,
    MASKED_PASSWORD,
    WORKFLOW_FILES,
)
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.files import read_workflow_files
from jobsieve.sources.landed import read_table, require_table
from jobsieve.workspace import observe_metrics, output_folder

# Defaults for values set in neither the candidate's entry nor its workflow settings.
DEFAULT_DISTANCE_BUCKETS = [5, 10, 25, 50, 100]
DEFAULT_LOCATION = "United States"
DEFAULT_TIMESPAN = "24h"
DEFAULT_SEARCH_LIMIT = 9999
DEFAULT_LOCATION_LIMIT = 999

# The job board's posting-age tokens, mapped to the aliases accepted in the settings.
TIMESPANS = {"r86400": ["24h", "24 hours", "1d"], "r604800": ["7d", "7 days", "1 week"]}

USUAL_DISTANCES = (1, 100)

SEVERITIES = {
    "missing_id": "error",
    "no_keywords": "error",
    "unusual_distance": "warning",
    "no_login": "info",
    "dry_run": "info",
}


def _max_distance() -> Column:
    configured = (
        nullifzero(name) for name in ("distance_miles", "settings.distance_miles")
    )
    return coalesce(*configured, lit(DEFAULT_DISTANCE.number()))


def _default_keywords() -> Column:
    return array_or_default(
        split_comma_separated("settings.default_keywords"),
        lit(DEFAULT_KEYWORDS.items()),
    )


def _timespan() -> Column:
    configured = or_default(empty_to_null("settings.search_timespan"), DEFAULT_TIMESPAN)
    matches = (
        when(lower(configured).isin(aliases), token)
        for token, aliases in TIMESPANS.items()
    )
    return coalesce(*matches, configured)


def _distance_buckets() -> Column:
    """Return the buckets up to the maximum distance, or just that distance if there are none."""
    buckets = or_default("settings.distance_buckets", DEFAULT_DISTANCE_BUCKETS)
    max_distance = _max_distance()
    return array_or_default(
        F.filter(buckets, lambda bucket: bucket <= max_distance), array(max_distance)
    )


def active_entries(configs: DataFrame, active_by_default: bool = False) -> DataFrame:
    """Return one row per active candidate with its effective settings, excluding credentials.

    If a candidate has several active entries, the first is used. ``active_by_default`` is the
    fallback for a null ``run_extract``.
    """
    active_configs = configs.filter(or_default("run_extract", active_by_default))
    configs_with_id = active_configs.withColumn(
        "candidate_id", or_default("candidate_id", "unknown")
    )
    entries = first_per_group(
        configs_with_id.drop("name", "username", "password"),
        ["candidate_id"],
        ["config_id"],
    )
    block_words = split_comma_separated(
        or_default("settings.blacklist_words", DEFAULT_BLOCK_WORDS.text())
    )
    default_location = or_default(
        empty_to_null("settings.default_location"), DEFAULT_LOCATION
    )
    locations = array_or_default(drop_empty_items("locations"), array(default_location))
    location_limit = or_default(
        "settings.jobs_per_location_limit", DEFAULT_LOCATION_LIMIT
    )
    return entries.select(
        "candidate_id",
        "config_id",
        "workflow_id",
        array_or_default(drop_empty_items("keywords"), _default_keywords()).alias(
            "keywords"
        ),
        transform(locations, strip).alias("locations"),
        _max_distance().alias("max_distance"),
        _timespan().alias("timespan"),
        or_default("settings.total_run_limit", DEFAULT_SEARCH_LIMIT).alias(
            "search_limit"
        ),
        location_limit.alias("location_limit"),
        _distance_buckets().alias("distances"),
        drop_empty_items("title_filters").alias("title_filters"),
        drop_empty_items("job_type_filters").alias("job_type_filters"),
        block_words.alias("block_words"),
    )


def read_configs(
    spark: SparkSession, data_dir: str, checked: bool = False
) -> DataFrame:
    """Read the configuration from `WORKFLOW_FILES` if set, otherwise from the landed table.

    If ``checked``, a table that is missing or lacks a column raises `MissingInputError`.
    """
    if files := WORKFLOW_FILES.text():
        return read_workflow_files(spark, files)
    return (require_table if checked else read_table)(
        spark, data_dir, "candidate_configs"
    )


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the configuration and return its `active_entries`."""
    return active_entries(read_configs(spark, data_dir))


def active_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active candidates with search settings resolved from entry, workflow and defaults."""
    entries = read_entries(spark, data_dir)
    formatted = entries.withColumns(
        {name: array_join(name, "|") for name in ("keywords", "locations")}
    )
    return formatted.drop(
        "distances", "title_filters", "job_type_filters", "block_words"
    )


def validate_configs(configs: DataFrame) -> DataFrame:
    """Return one row per entry and finding in `SEVERITIES`, without exposing configured values."""
    has_keyword = or_default(
        exists("keywords", lambda keyword: ~is_blank(keyword)), False
    )
    no_password = is_blank("password") | (col("password") == MASKED_PASSWORD)
    conditions = {
        "missing_id": is_blank("candidate_id"),
        "no_keywords": ~has_keyword & (size(_default_keywords()) == 0),
        "unusual_distance": ~_max_distance().between(*USUAL_DISTANCES),
        "no_login": is_blank("username") | no_password,
        "dry_run": col("settings.dry_run"),
    }
    checks = [
        struct(
            lit(name).alias("finding"),
            lit(severity).alias("severity"),
            conditions[name].alias("applies"),
        )
        for name, severity in SEVERITIES.items()
    ]
    check_results = configs.select("config_id", "workflow_id", inline(array(*checks)))
    return check_results.filter("applies").select(
        "config_id", "finding", "workflow_id", "severity"
    )


def finding_counts() -> dict[str, Column]:
    """Return aggregate expressions that count each finding type from `validate_configs`."""
    return {name: count_if(col("finding") == name) for name in SEVERITIES}


def config_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the configuration, write and return the findings, and report their counts."""
    findings = validate_configs(read_configs(spark, data_dir, checked=True))
    out_path = output_folder(spark, out_dir)
    findings, counts = observe_metrics(findings, **finding_counts())
    stored_findings = SnapshotTable(out_path / "config_findings").write(findings)
    report(out_path, "config_validation", **counts.get)
    return stored_findings


def redact_passwords(df: DataFrame) -> DataFrame:
    """Replace every ``password`` with an empty string."""
    return df.withColumn("password", lit(""))


def candidate_scrub(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write shareable copies of the candidate cache and configuration, with passwords redacted.

    Returns the rows of both copies, flagging those that contained a real password.
    """
    out_path = output_folder(spark, out_dir)
    had_password = ~null_to_empty("password").isin("", MASKED_PASSWORD)

    def write_redacted_copy(table_name: str, origin: str, key: str) -> DataFrame:
        original = read_table(spark, data_dir, table_name)
        redacted = SnapshotTable(out_path / f"scrubbed_{table_name}").write(
            redact_passwords(original)
        )
        return redacted.join(
            original.select(key, had_password.alias("had_password")), key
        ).select(
            lit(origin).alias("origin"),
            col(key).cast("string").alias("row_key"),
            "candidate_id",
            "name",
            "username",
            "password",
            "had_password",
        )

    cache = write_redacted_copy("candidate_cache", "cache", "candidate_id")
    return cache.unionByName(
        write_redacted_copy("candidate_configs", "config", "config_id")
    )
