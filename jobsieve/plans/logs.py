"""Parse and render the collectors' structured log format.

An entry is ``YYYY-MM-DD HH:MM:SS LEVEL [field=value ...] message=...``. Its message may span
multiple lines, such as a stack trace, and continues until the next entry starts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    regexp_replace,
    rpad,
    split,
    when,
)

from jobsieve.functions.text import (
    regexp_extract_or_null,
    empty_to_null,
    or_default,
    null_to_empty,
)
from jobsieve.functions.times import (
    DATE_TIME_PATTERN,
    to_calendar_date,
    parse_timestamp,
    format_timestamp,
)
from jobsieve.operators.columns import with_computed_columns
from jobsieve.operators.groups import collect_ordered_list
from jobsieve.operators.running import RunningLast, with_running_aggregates
from jobsieve.reporting import report
from jobsieve.session import run_concurrently
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sinks.text_files import TextFiles
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize, observe_metrics, output_folder

# Log levels, their padded width, and the optional fields in order of appearance.
LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]
LEVEL_WIDTH = 7
FIELDS = ["job_id", "step", "event", "exception_type"]

_HEADER_PATTERN = (
    rf"\A({DATE_TIME_PATTERN}) ({'|'.join(LEVELS)}) +"
    + "".join(f"(?:{field}=([^ ]+) )?" for field in FIELDS)
    + "message="
)


def with_entry_starts(lines: DataFrame) -> DataFrame:
    """Add a ``started`` column: the line_id if the line starts an entry, otherwise null."""
    lines = lines.select("line_id", "log_file", null_to_empty("line").alias("line"))
    with_header_time = with_computed_columns(
        lines, time=regexp_extract_or_null("line", _HEADER_PATTERN)
    )
    start_line_id = when(parse_timestamp("time").isNotNull(), col("line_id")).alias(
        "started"
    )
    return with_header_time.select(*lines.columns, start_line_id)


def get_continuation_lines(marked_lines: DataFrame) -> DataFrame:
    """Return deduplicated continuation lines with the line_id of their parent ``entry``.

    ``entry`` is null before a file's first entry. The line text is excluded from the per-file sort.
    """
    line_metadata = marked_lines.drop("line").distinct()
    forward_filled = with_running_aggregates(
        line_metadata, ["log_file"], ["line_id"], entry=RunningLast("started")
    )
    entry_ids = forward_filled.filter("started IS NULL").select("line_id", "entry")
    continuation_lines = (
        marked_lines.filter("started IS NULL")
        .drop("started")
        .dropDuplicates(["line_id"])
    )
    return continuation_lines.join(entry_ids, "line_id")


def parse_entries(marked_lines: DataFrame, continuation_lines: DataFrame) -> DataFrame:
    """Build one typed row per entry from `with_entry_starts` and `get_continuation_lines`."""
    continuations = continuation_lines.dropna(subset="entry").groupBy(
        col("entry").alias("line_id")
    )
    continuations = continuations.agg(
        collect_ordered_list("line", [continuation_lines.line_id]).alias("tail")
    )
    header_lines = marked_lines.dropna(subset="started").dropDuplicates(["line_id"])
    raw_entries = header_lines.join(continuations, "line_id", "left").select(
        "line_id",
        "log_file",
        concat_ws("\n", "line", "tail").alias("text"),
        (or_default(array_size("tail"), 0) + 1).alias("line_count"),
    )
    # Normalize the header to one space after each field so that a single split parses the entry.
    field_names = ["day", "time", "level", *FIELDS, "message"]
    replacement = "".join(f"${group} " for group in range(1, len(field_names) - 1))
    normalized = regexp_replace("text", _HEADER_PATTERN, replacement)
    tokenized = with_computed_columns(
        raw_entries, parts=split(normalized, " ", len(field_names))
    )
    fields = {name: col("parts")[index] for index, name in enumerate(field_names)}
    return tokenized.select(
        "line_id",
        "log_file",
        concat_ws(" ", fields["day"], fields["time"]).cast("timestamp_ntz").alias("ts"),
        *(empty_to_null(fields[name]).alias(name) for name in ("level", *FIELDS)),
        fields["message"].alias("message"),
        "line_count",
    )


def ingest_lines(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write parsed entries partitioned by day, and quarantine lines that belong to no entry."""
    out = output_folder(lines.sparkSession, out_dir)
    marked_lines = with_entry_starts(lines)
    continuation_lines = materialize(get_continuation_lines(marked_lines))
    entries = parse_entries(marked_lines, continuation_lines).withColumn(
        "day", to_calendar_date("ts")
    )
    entries, entry_metrics = observe_metrics(
        entries.hint("rebalance", "day"), entries=count("*")
    )
    orphan_lines = continuation_lines.filter("entry IS NULL").drop("entry")
    orphan_lines, quarantine_metrics = observe_metrics(
        orphan_lines, quarantined=count("*")
    )
    stored_entries, _ = run_concurrently(
        lines.sparkSession,
        partial(SnapshotTable(out / "log_entries", ["day"]).write, entries),
        partial(SnapshotTable(out / "quarantined_log_lines").write, orphan_lines),
    )
    report(out, "log_ingest", **entry_metrics.get, **quarantine_metrics.get)
    return stored_entries.drop("day")


def log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the landed log lines, stack traces included, into a typed table of entries."""
    return ingest_lines(read_table(spark, data_dir, "log_lines"), out_dir)


def log_line() -> Column:
    """Format a run event as a log entry."""
    level = rpad("level", greatest(length("level"), lit(LEVEL_WIDTH)), " ")
    fields = [concat(lit(f"{field}="), empty_to_null(field)) for field in FIELDS]
    message = concat(lit("message="), null_to_empty("message"))
    return concat_ws(" ", format_timestamp("ts"), level, *fields, message)


def log_render(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write run events as log text, sorted by timestamp and partitioned by day."""
    events = read_table(spark, data_dir, "run_events")
    lines = events.select(
        "event_id", to_calendar_date("ts").alias("day"), log_line().alias("line"), "ts"
    )
    lines = materialize(lines.distinct())
    sink = TextFiles(output_folder(spark, out_dir) / "logs", ["day"])
    sink.write(lines.orderBy("day", "ts", "event_id"), "line")
    return lines.drop("ts")
