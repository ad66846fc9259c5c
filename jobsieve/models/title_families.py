"""Cluster saved job titles into role families, each named by a phrase usable as a title filter.

Employers add seniority levels and qualifiers to a role: "Senior Data Engineer II - Payments". The
base role is also posted often on its own, and appears within many other titles. Each title is
therefore assigned to the title it contains that scores highest on those two signals. This needs no
labels, word lists or cluster count, and works in any language with word separators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, log1p

from jobsieve.functions.text import (
    WORD_CHARACTER,
    regexp_extract_or_null,
    normalise,
    to_single_line,
)
from jobsieve.functions.words import mark_boundaries, needle
from jobsieve.operators.groups import last_per_group, top_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.phrases import find_phrases
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize, output_folder

MAX_PROPOSALS = 3

# Filters must start and end with a word, so trim leading and trailing non-word characters.
_ROLE_PATTERN = rf"(?s)({WORD_CHARACTER}(?:.*{WORD_CHARACTER})?)"


def _get_titled_jobs(jobs: DataFrame) -> DataFrame:
    """Return history rows with a known title, normalising the title and adding a ``job`` key."""
    normalised = jobs.withColumns(
        {"title": normalise("title"), "job": coalesce("job_id", "id")}
    )
    return normalised.filter(col("title") != "unknown")


def assign_families(jobs: DataFrame) -> DataFrame:
    """Return the job count and ``family`` of each distinct normalised title that contains a word."""
    titles = _get_titled_jobs(jobs).groupBy("title")
    titles = titles.agg(
        F.min("id").alias("title_id"), count_distinct("job").alias("jobs")
    )
    titles = materialize(titles.withColumn("marked", mark_boundaries("title")))
    roles = titles.groupBy(
        regexp_extract_or_null(to_single_line("title"), _ROLE_PATTERN).alias("family")
    )
    roles = roles.agg(F.sum("jobs").alias("posted")).withColumn(
        "needle", needle("family")
    )
    roles = materialize(roles)

    matches = find_phrases(
        titles.select("title_id", "marked"), "marked", roles.select("needle")
    )
    matches = materialize(matches)
    # Log-scale the match count so a generic, rarely posted "engineer" doesn't absorb specific roles.
    weight = col("posted") * log1p("count")
    role_weights = roles.join(matches.groupBy("needle").count(), "needle")
    role_weights = role_weights.select("needle", "family", weight.alias("weight"))
    weighted_matches = lookup_join(matches, role_weights, ["needle"], "inner").drop(
        "needle"
    )
    best_matches = last_per_group(weighted_matches, ["title_id"], ["weight", "family"])
    return titles.join(best_matches, "title_id").select("title", "jobs", "family")


def title_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group saved titles into role families, and write each title with its family's size."""
    assignments = materialize(
        assign_families(read_table(spark, data_dir, "extracted_jobs"))
    )
    family_sizes = assignments.groupBy("family").agg(
        count("*").alias("family_titles"), F.sum("jobs").alias("family_jobs")
    )
    enriched = lookup_join(assignments, family_sizes, ["family"]).select(
        "title", "jobs", *family_sizes.columns
    )
    return SnapshotTable(output_folder(spark, out_dir) / "title_families").write(
        enriched
    )


def proposed_title_filters(
    spark: SparkSession, data_dir: str, limit: int = MAX_PROPOSALS
) -> DataFrame:
    """Suggest each candidate's top role families, by saved job count, as title filters."""
    jobs = read_table(spark, data_dir, "extracted_jobs")
    saved_jobs = _get_titled_jobs(jobs).filter("candidate_id IS NOT NULL")
    counts = (
        lookup_join(saved_jobs, assign_families(jobs).drop("jobs"), ["title"], "inner")
        .groupBy("candidate_id", col("family").alias("title_filter"))
        .agg(count_distinct("job").alias("jobs"))
    )
    top_filters = top_per_group(
        counts, ["candidate_id"], [desc("jobs"), "title_filter"], limit
    )
    return top_filters.select("candidate_id", "rank", "title_filter", "jobs")
