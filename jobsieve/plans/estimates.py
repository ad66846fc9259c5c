"""Approximate analytics over large sets of job ids, using sketches and Bloom filters."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from jobsieve.functions.times import to_calendar_date, seconds_between
from jobsieve.operators.bloom import probe_bloom_filter, build_bloom_filter
from jobsieve.plans.cards import get_identified_cards
from jobsieve.plans.history import read_history
from jobsieve.plans.sightings import sightings
from jobsieve.settings import RETENTION, RETENTION_DAYS
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_table
from jobsieve.workspace import output_folder

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

LIFETIME_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def build_daily_sketches(cards: DataFrame) -> DataFrame:
    """Return the card count and a HyperLogLog ``sketch`` of job ids per keyword and day."""
    grouped = sightings(cards, "keyword").groupBy(
        "keyword", to_calendar_date("seen_at").alias("day")
    )
    sketch = hll_sketch_agg("job_id", SKETCH_PRECISION)
    return grouped.agg(count("*").alias("cards"), sketch.alias("sketch"))


def _estimate_distinct(sketches: Column) -> Column:
    # Only a merged sketch gives an estimate that is independent of insertion order.
    merged = hll_union_agg(sketches)
    return hll_sketch_estimate(hll_union(merged, merged))


def estimate_jobs_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct ``jobs`` per keyword in a date range from `build_daily_sketches` output."""
    in_range = sketches.filter(col("day").between(first_day, last_day))
    return in_range.groupBy("keyword").agg(
        _estimate_distinct(col("sketch")).alias("jobs")
    )


def estimate_trailing_jobs(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct jobs for each day with a sketch and for its trailing window of ``days``."""
    is_window_end = col("age") == 0
    windows = sketches.withColumn("age", explode(lit(list(range(days))))).groupBy(
        "keyword", date_add("day", "age").alias("day")
    )
    estimates = windows.agg(
        F.sum(when(is_window_end, col("cards"))).alias("cards"),
        _estimate_distinct(when(is_window_end, col("sketch"))).alias("day_jobs"),
        _estimate_distinct(col("sketch")).alias("window_jobs"),
    )
    return estimates.dropna(subset="cards")


def approx_distinct_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write daily sketches per keyword and estimate daily and trailing distinct posting counts."""
    table = SnapshotTable(output_folder(spark, out_dir) / "daily_job_sketches")
    sketches = table.write(
        build_daily_sketches(read_table(spark, data_dir, "job_cards"))
    )
    return estimate_trailing_jobs(sketches, days)


def compute_lifetime_quantiles(cards: DataFrame) -> DataFrame:
    """Compute per-keyword quantiles of the time between a job's first and last sighting."""
    lifetime_seconds = seconds_between(F.min("seen_at"), F.max("seen_at")).alias(
        "seconds"
    )
    jobs = (
        get_identified_cards(cards).groupBy("keyword", "job_id").agg(lifetime_seconds)
    )
    hours = col("seconds").cast("double") / 3600
    quantiles = percentile_approx(hours, list(LIFETIME_QUANTILES.values()))
    return jobs.groupBy("keyword").agg(
        count("*").alias("jobs"),
        count_if(col("seconds") > int(RETENTION.total_seconds())).alias(
            "over_retention"
        ),
        *(quantiles[i].alias(name) for i, name in enumerate(LIFETIME_QUANTILES)),
    )


def approx_posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting lifetimes per keyword, to check whether history retention is long enough."""
    return compute_lifetime_quantiles(read_table(spark, data_dir, "job_cards"))


def seen_prefilter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the history's job ids and probe it with the cards' job ids."""
    out = output_folder(spark, out_dir)
    cards = read_table(spark, data_dir, "job_cards")
    shards = build_bloom_filter(read_history(out, data_dir), "job_id")
    bloom_filter = SnapshotTable(out / "seen_filter").write(shards)
    jobs = sightings(cards).groupBy("job_id").agg(count("*").alias("sightings"))
    return probe_bloom_filter(jobs, "job_id", bloom_filter, "maybe_seen")
