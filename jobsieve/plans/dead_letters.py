"""Dead-letter records for failed apply link captures, used to fix the selector rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, length

from jobsieve.functions.cards import classify_apply_method, get_capture_failure_reason
from jobsieve.functions.times import format_compact_timestamp
from jobsieve.operators.groups import first_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.plans.cards import SEEN_ORDER
from jobsieve.plans.pages import get_pages_with_html
from jobsieve.plans.sightings import sightings
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_tables
from jobsieve.workspace import materialize, output_folder


def capture_name(time: str) -> Column:
    """Build a dead-letter record's name from its failure reason, job id and timestamp."""
    return concat_ws("_", "reason", "job_id", format_compact_timestamp(time)).alias(
        "capture_name"
    )


def get_failed_captures(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the first failed card per job and reason, with its page's ``html`` if available."""
    failed_cards = cards.withColumn(
        "reason", get_capture_failure_reason(classify_apply_method())
    ).dropna(subset="reason")
    failures = sightings(failed_cards, "reason", "page_id")
    first_failures = first_per_group(
        failures, ["job_id", "reason"], SEEN_ORDER, failures=count("*")
    )
    first_failures = materialize(first_failures)
    # Filter to the few pages needed first, so deduplication only shuffles their HTML.
    page_ids = first_failures.select("page_id").distinct()
    matched_pages = lookup_join(
        get_pages_with_html(pages), page_ids, ["page_id"], "left_semi"
    )
    return lookup_join(first_failures, matched_pages.distinct(), ["page_id"]).select(
        "job_id",
        "reason",
        "failures",
        "card_id",
        "page_id",
        "seen_at",
        capture_name("seen_at"),
        length("html").alias("html_chars"),
        "html",
    )


def dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write failed apply link captures with their page HTML, partitioned by failure reason."""
    failed_captures = get_failed_captures(
        *read_tables(spark, data_dir, "job_cards", "result_pages")
    )
    table = SnapshotTable(
        output_folder(spark, out_dir) / "dead_letter_pages", ["reason"]
    )
    return table.write(failed_captures).drop("html")
