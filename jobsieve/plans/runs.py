"""Derive counters, retry rankings, errors and reports from collector run events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    least,
    lit,
    lower,
    min_by,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from jobsieve.functions.text import empty_to_null, or_default, null_to_empty
from jobsieve.functions.times import (
    seconds_between,
    format_compact_timestamp,
    format_timestamp,
)
from jobsieve.operators.groups import collect_ordered_list, top_per_group
from jobsieve.plans.cards import SEEN_ORDER
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sinks.text_files import TextFiles
from jobsieve.sources.landed import read_table, read_tables
from jobsieve.workspace import materialize, output_folder

EVENT_ORDER = ["ts", "event_id"]
CLOSING_EVENTS = ["run_ok", "run_interrupted", "run_error"]

# Maps each run counter to the event name or log level that it counts.
EVENT_COUNTERS = {
    "jobs_found": "job_found",
    "jobs_saved": "job_saved",
    "skipped_duplicate": "skipped_duplicate",
    "skipped_easy_apply": "skipped_easy_apply",
    "jobs_failed": "job_failed",
    "pages_visited": "page_visited",
    "scroll_attempts": "scroll_attempt",
}
LEVEL_COUNTERS = {"errors": "ERROR", "warnings": "WARNING"}
APPLY_COUNTERS = ["attempted", "submitted", "skipped", "failed"]

# Error message substrings that indicate a lost browser session, recoverable by a restart.
RESTART_MARKERS = [
    "invalid session",
    "disconnected",
    "no such window",
    "browser_crash",
    "retry_failed",
]

RECENT_ERRORS = 5
MESSAGE_PREVIEW_LENGTH = 80


def distinct_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id``, ``run_id``, ``ts`` and ``columns``, and drop duplicate rows."""
    return events.select("event_id", "run_id", "ts", *columns).distinct()


def first_event_value(column: str) -> Column:
    """Return the column's value for the earliest event in a group, even if null."""
    return min_by(column, struct(*EVENT_ORDER))


def closing_event(*columns: str) -> Column:
    """Return ``ts``, ``event`` and ``columns`` of the latest terminal event in a group, or null."""
    is_terminal = col("event").isin(CLOSING_EVENTS)
    return F.max(when(is_terminal, struct(*EVENT_ORDER, "event", *columns)))


def count_events(name: str) -> Column:
    """Count the events with the given name in a group."""
    return count_if(col("event") == name)


def is_error() -> Column:
    """Check whether an event's level is exactly ERROR."""
    return col("level") == "ERROR"


def restart_marker() -> Column:
    """Return the first of `RESTART_MARKERS` that an event's message contains, or null."""
    message = lower("message")
    return coalesce(
        *(when(message.contains(marker), marker) for marker in RESTART_MARKERS)
    )


def _step_name() -> Column:
    return or_default(empty_to_null("step"), "unknown").alias("step")


def compute_run_metrics(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per run with its timestamps, duration and counters."""
    runs = distinct_events(events, "candidate_id", "level", "event").groupBy("run_id")
    totals = runs.agg(
        first_event_value("candidate_id").alias("candidate_id"),
        F.min("ts").alias("started_at"),
        closing_event()["ts"].alias("completed_at"),
        *(count_events(event).alias(name) for name, event in EVENT_COUNTERS.items()),
        *(
            count_if(col("level") == level).alias(n)
            for n, level in LEVEL_COUNTERS.items()
        ),
    )
    minutes = F.round(seconds_between("started_at", "completed_at") / 60, 2)
    return totals.select(
        "run_id",
        "candidate_id",
        format_compact_timestamp("started_at").alias("run_label"),
        "started_at",
        "completed_at",
        minutes.cast("double").alias("duration_minutes"),
        *EVENT_COUNTERS,
        *LEVEL_COUNTERS,
    )


def run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's counters and duration to the runs table."""
    table = SnapshotTable(output_folder(spark, out_dir) / "runs")
    return table.write(compute_run_metrics(read_table(spark, data_dir, "run_events")))


def rank_retries(events: DataFrame) -> DataFrame:
    """Rank each run's steps by retry count. Windows run over per-step totals, not raw events."""
    retries = distinct_events(events.filter(col("event") == "retry"), _step_name())
    retry_counts = retries.groupBy("run_id", "step").agg(
        count("*").alias("retries"), F.min(struct(*EVENT_ORDER)).alias("first")
    )
    run_window = Window.partitionBy("run_id")
    return retry_counts.select(
        "run_id",
        "step",
        "retries",
        row_number().over(run_window.orderBy(desc("retries"), "first")).alias("rank"),
        (col("retries") / F.sum("retries").over(run_window)).alias("share"),
    )


def retries_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps of each run, ranked by retry count."""
    return rank_retries(read_table(spark, data_dir, "run_events"))


def recent_errors(events: DataFrame, limit: int = RECENT_ERRORS) -> DataFrame:
    """Return each run's latest ``limit`` errors with truncated messages, numbered oldest first."""
    message = substring(null_to_empty("message"), 1, MESSAGE_PREVIEW_LENGTH).alias(
        "message"
    )
    errors = distinct_events(events.filter(is_error()), _step_name(), message)
    totals = errors.groupBy("run_id").agg(count("*").alias("total_errors"))
    latest = top_per_group(
        errors, ["run_id"], [desc(name) for name in EVENT_ORDER], limit
    )
    error_number = (least("total_errors", lit(limit)) - col("rank") + 1).cast("int")
    return latest.join(totals, "run_id").select(
        "event_id",
        "run_id",
        error_number.alias("turn"),
        "ts",
        "step",
        "message",
        "total_errors",
    )


def last_errors(
    spark: SparkSession, data_dir: str, limit: int = RECENT_ERRORS
) -> DataFrame:
    """Return each run's most recent errors, with messages truncated for reporting."""
    return recent_errors(read_table(spark, data_dir, "run_events"), limit)


def triage_errors(events: DataFrame) -> DataFrame:
    """Return each distinct error with its `restart_marker` and ``action`` ('retry' or 'drop')."""
    errors = events.filter(is_error()).select(
        "event_id", "run_id", restart_marker().alias("marker")
    )
    action = when(col("marker").isNull(), "drop").otherwise("retry")
    return errors.distinct().withColumn("action", action)


def error_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify errors by recovery action: retry with a new browser, or drop the search location."""
    return triage_errors(read_table(spark, data_dir, "run_events"))


def count_apply_events(events: DataFrame) -> DataFrame:
    """Compute `APPLY_COUNTERS` per run, plus the count and names of unrecognised apply events."""
    apply_events = distinct_events(events.filter(col("step") == "apply"), "event")
    is_unknown = ~or_default(col("event").isin(APPLY_COUNTERS), False)
    unknown_names = sort_array(collect_set(when(is_unknown, col("event"))))
    return apply_events.groupBy("run_id").agg(
        *(count_events(name).alias(name) for name in APPLY_COUNTERS),
        count_if(is_unknown).alias("unknown"),
        array_join(unknown_names, "|").alias("unknown_names"),
    )


def session_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted, submitted, skipped and failed applications per run; list unknown events."""
    return count_apply_events(read_table(spark, data_dir, "run_events"))


def _build_report_lists(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Build each run's four report lists, reducing to one row per entry before collecting."""
    search_terms = (
        cards.withColumnsRenamed(
            {"keyword": "keywords", "search_location": "locations"}
        )
        .unpivot(["run_id", *SEEN_ORDER], ["keywords", "locations"], "list", "entry")
        .groupBy("run_id", "list", "entry")
        .agg(F.min(struct(*SEEN_ORDER)).alias("first"))
    )
    retries = rank_retries(events).select(
        "run_id",
        lit("retries").alias("list"),
        format_string("%s %d", "step", "retries").alias("entry"),
        "rank",
    )
    errors = recent_errors(events).select(
        "run_id",
        lit("recent_errors").alias("list"),
        format_string("[%s] %s", "step", "message").alias("entry"),
        col("turn").alias("rank"),
    )

    def concat_entries(name: str, separator: str) -> Column:
        entry = when(col("list") == name, col("entry"))
        entries = array_compact(collect_ordered_list(entry, ["first", "rank"]))
        return when(count(entry) > 0, array_join(entries, separator)).alias(name)

    entries = search_terms.unionByName(retries.union(errors), allowMissingColumns=True)
    return entries.groupBy("run_id").agg(
        concat_entries("keywords", ", "),
        concat_entries("locations", ", "),
        concat_entries("retries", "\n"),
        concat_entries("recent_errors", "\n"),
    )


def _report_text() -> Column:
    def format_line(label: str, value: Column | str) -> Column:
        return concat(lit(f"{label + ':':<20}"), value)

    def format_section(heading: str, column: str) -> Column:
        return concat(lit(f"\n{heading}\n"), empty_to_null(column))

    counter_lines = [
        format_line(name.replace("_", " ").capitalize(), col(name).cast("string"))
        for name in (*EVENT_COUNTERS, *LEVEL_COUNTERS)
    ]
    minutes = col("duration_minutes").cast("decimal(14,2)").cast("string")
    return concat_ws(
        "\n",
        format_string("# Run %s", "run_id"),
        format_line("Candidate", "candidate_id"),
        format_line("Started", "started"),
        format_line("Ended", "ended"),
        format_line("Duration", concat(minutes, lit(" minutes"))),
        format_line("Keywords", "keywords"),
        format_line("Locations", "locations"),
        *counter_lines,
        format_section("## Retries by step", "retries"),
        format_section("## Recent errors", "recent_errors"),
        lit(""),
    )


def reports(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Build each run's summary, as separate columns and as formatted ``report`` text."""
    defaults = {
        "keywords": "None",
        "locations": "None",
        "retries": "",
        "recent_errors": "",
    }
    return (
        compute_run_metrics(events)
        .join(_build_report_lists(events, cards), "run_id", "left")
        .fillna(defaults)
        .withColumn("started", format_timestamp("started_at"))
        .withColumn(
            "ended", or_default(format_timestamp("completed_at"), "In Progress")
        )
        .select("run_id", "started", "ended", *defaults, _report_text().alias("report"))
    )


def run_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every run's summary as text: times, searches, counters, retries and recent errors."""
    summaries = materialize(
        reports(*read_tables(spark, data_dir, "run_events", "job_cards"))
    )
    TextFiles(output_folder(spark, out_dir) / "run_reports").write(summaries, "report")
    return summaries
