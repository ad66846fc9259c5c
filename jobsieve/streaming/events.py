"""Streaming jobs for run events, which may arrive out of order and more than once."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    struct,
    when,
    xxhash64,
)

from jobsieve.functions.text import or_default
from jobsieve.functions.times import get_period_index
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.running import RunningMax, RunningLast, with_running_aggregates
from jobsieve.plans.runs import (
    EVENT_ORDER,
    closing_event,
    count_events,
    is_error,
    restart_marker,
)
from jobsieve.sinks.changelog import RetractionLog
from jobsieve.streaming.feeds import KeyedStreamJob, StreamJob
from jobsieve.streaming.replay import DEFAULT_NUM_BATCHES, replay
from jobsieve.workspace import materialize_with_count, output_folder

STATUS_BY_EVENT = {
    "run_ok": "success",
    "run_interrupted": "interrupted",
    "run_error": "failed",
}
RUN_COUNTERS = ["pages", "saved", "errors"]

# Errors at most BURST_GAP apart form a burst, which raises an alert at MIN_BURST_ERRORS errors.
BURST_GAP = timedelta(seconds=60)
MIN_BURST_ERRORS = 3


class RunProgress(KeyedStreamJob):
    """Maintains one status row per run. All aggregates are independent of arrival order."""

    name = "run_progress"
    feeds = {"run_events": ["run_id", *EVENT_ORDER, "level", "step", "event"]}

    def transform(self, events: DataFrame) -> DataFrame:
        return events

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events, _ = self.first_arrivals(batch_df, "ts", batch_id)
        runs = events.groupBy("run_id").agg(
            closing_event().alias("closing"),
            F.min("ts").alias("first_ts"),
            F.max(struct(*EVENT_ORDER, "step")).alias("last"),
            count_events("page_visited").alias("pages"),
            count_events("job_saved").alias("saved"),
            count_if(is_error()).alias("errors"),
        )
        self.table.upsert_once(runs, batch_id)

    def combine(self, df: DataFrame) -> DataFrame:
        agg_funcs = {"closing": F.max, "first_ts": F.min, "last": F.max}
        agg_funcs |= dict.fromkeys(RUN_COUNTERS, F.sum)
        return df.groupBy("run_id").agg(
            *(func(c).alias(c) for c, func in agg_funcs.items())
        )

    def result(self) -> DataFrame:
        status_map = create_map(
            *(lit(x) for pair in STATUS_BY_EVENT.items() for x in pair)
        )
        return self.table.read().select(
            "run_id",
            or_default(status_map[col("closing.event")], "running").alias("status"),
            "first_ts",
            col("last.ts").alias("last_ts"),
            col("last.step").alias("last_step"),
            *RUN_COUNTERS,
        )


class ErrorBursts(StreamJob):
    """Maintains one alert per candidate and error burst, including bursts still in progress.

    Each batch is pre-aggregated by candidate and `BURST_GAP` time bucket, since errors in a bucket
    always belong to one burst. Stored bursts within `BURST_GAP` of the new errors' time range are
    retracted and merged with them, so arbitrarily late errors can extend or merge bursts. Bursts
    below the alert threshold are also stored.
    """

    name = "error_alerts"
    feeds = {"run_events": ["candidate_id", *EVENT_ORDER, "level", "message"]}

    @cached_property
    def bursts(self) -> RetractionLog:
        return RetractionLog(self.out / self.name, "burst_end")

    def transform(self, events: DataFrame) -> DataFrame:
        marker = restart_marker().alias("marker")
        return events.filter(is_error()).select("candidate_id", *EVENT_ORDER, marker)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        errors, span = self.first_arrivals(batch_df, "ts", batch_id)
        buckets = errors.groupBy(
            "candidate_id", get_period_index("ts", BURST_GAP).alias("slot")
        ).agg(
            F.min("ts").alias("burst_start"),
            F.max("ts").alias("burst_end"),
            F.count("*").alias("errors"),
            F.count("marker").alias("retryable"),
        )
        buckets = buckets.drop("slot")
        merge_bounds = errors.groupBy("candidate_id").agg(
            (F.min("ts") - lit(BURST_GAP)).alias("earliest"),
            (F.max("ts") + lit(BURST_GAP)).alias("latest"),
        )
        recent_bursts = self.bursts.read_from(span, BURST_GAP, batch_id, like=buckets)
        overlapping = lookup_join(
            recent_bursts, merge_bounds, ["candidate_id"], "inner"
        )
        overlapping = overlapping.filter(
            "burst_end >= earliest AND burst_start <= latest"
        )
        intervals, count = materialize_with_count(
            buckets.unionByName(overlapping, allowMissingColumns=True)
        )
        retractions = intervals.filter("latest IS NOT NULL").select(buckets.columns)
        self.bursts.change_once(
            merge_error_intervals(intervals, count), retractions, batch_id, span
        )

    def result(self) -> DataFrame:
        return self.bursts.read().filter(col("errors") >= MIN_BURST_ERRORS)


def merge_error_intervals(intervals: DataFrame, count: int) -> DataFrame:
    """Merge ``count`` distinct, possibly overlapping error intervals into bursts."""
    intervals = intervals.withColumn("piece", xxhash64(*intervals.columns))
    order_by = ["burst_start", "piece"]
    intervals = with_running_aggregates(
        intervals, ["candidate_id"], order_by, count, reached=RunningMax("burst_end")
    )
    is_new_burst = or_default(
        col("burst_start") > col("reached") + lit(BURST_GAP), True
    )
    intervals = intervals.withColumn("opens", when(is_new_burst, col("burst_start")))
    intervals = with_running_aggregates(
        intervals, ["candidate_id"], order_by, count, opened=RunningLast("opens")
    )
    return intervals.groupBy(
        "candidate_id", coalesce("opens", "opened").alias("burst_start")
    ).agg(
        F.max("burst_end").alias("burst_end"),
        F.sum("errors").alias("errors"),
        F.sum("retryable").alias("retryable"),
    )


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the landed events through `RunProgress` and return the status of each run."""
    return replay(RunProgress(output_folder(spark, out_dir)), data_dir, num_batches)


def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the landed events through `ErrorBursts` and return the alerts."""
    return replay(ErrorBursts(output_folder(spark, out_dir)), data_dir, num_batches)
