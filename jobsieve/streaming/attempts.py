"""Streaming join between the apply attempt and result card feeds."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from jobsieve.functions.times import get_period_index, whole_seconds_between
from jobsieve.operators.joins import lookup_join
from jobsieve.plans.cards import ID_INPUT_COLUMNS, get_identified_cards
from jobsieve.sinks.changelog import RetractionLog
from jobsieve.streaming.feeds import StreamJob
from jobsieve.streaming.replay import DEFAULT_NUM_BATCHES, replay
from jobsieve.workspace import materialize, output_folder

# An attempt matches a sighting of the same run and job if it follows within this interval.
SIGHTING_TTL = timedelta(hours=24)


def join_attempts_to_sightings(attempts: DataFrame, cards: DataFrame) -> DataFrame:
    """Join attempts to cards seen for the same run and job up to `SIGHTING_TTL` earlier.

    Either input may mix attempt and card rows; each is filtered to the relevant type.
    """
    period = get_period_index("time", SIGHTING_TTL)
    attempt_rows = attempts.filter("attempt_id IS NOT NULL").drop("card_id")
    attempt_rows = attempt_rows.withColumn("period", explode(array(period - 1, period)))
    sightings = cards.filter("card_id IS NOT NULL").select(
        "run_id",
        "job_id",
        period.alias("period"),
        "card_id",
        col("time").alias("seen_at"),
    )
    gap = whole_seconds_between("seen_at", "time").alias("gap_seconds")
    return (
        lookup_join(sightings, attempt_rows, ["run_id", "job_id", "period"], "inner")
        .filter(col("time").between(col("seen_at"), col("seen_at") + lit(SIGHTING_TTL)))
        .select("attempt_id", "card_id", "job_id", gap, "time")
    )


class SightingAttempts(StreamJob):
    """Emits each matching attempt and card pair once both have arrived, in either order.

    An unmatched attempt is emitted immediately with a null card, then retracted if a match arrives
    later. Unlike a stream-stream join, this avoids skewing a hot job's rows into one partition.
    """

    name = "sighting_attempts"
    feeds = {
        "apply_attempts": ["attempt_id", "run_id", "job_id", "attempted_at"],
        "job_cards": ["card_id", "run_id", "seen_at", *ID_INPUT_COLUMNS],
    }

    @cached_property
    def table(self) -> RetractionLog:
        return RetractionLog(self.out / self.name, "time")

    def transform(self, attempts: DataFrame, cards: DataFrame) -> DataFrame:
        join_keys = ["run_id", "job_id"]
        attempt_rows = attempts.select(
            *join_keys, col("attempted_at").alias("time"), "attempt_id"
        )
        sightings = get_identified_cards(cards).select(
            *join_keys, col("seen_at").alias("time"), "card_id"
        )
        return attempt_rows.unionByName(sightings, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rows, span = self.first_arrivals(batch_df, "time", batch_id)
        prior_rows = self.arrivals("time").read_from(
            span, SIGHTING_TTL, batch_id, like=new_rows
        )
        matches = join_attempts_to_sightings(new_rows, new_rows.union(prior_rows))
        matches = materialize(
            matches.union(join_attempts_to_sightings(prior_rows, new_rows))
        )
        matched_ids = matches.select("attempt_id").distinct()

        new_attempts = new_rows.filter("attempt_id IS NOT NULL").select(
            "attempt_id", "job_id", "time"
        )
        unmatched = new_attempts.join(matched_ids, "attempt_id", "left_anti")
        recent_output = self.table.read_from(span, timedelta(0), batch_id, like=matches)
        retractions = recent_output.filter("card_id IS NULL").join(
            matched_ids, "attempt_id", "left_semi"
        )
        inserts = matches.unionByName(unmatched, allowMissingColumns=True)
        self.table.change_once(inserts, retractions, batch_id, span)

    def result(self) -> DataFrame:
        return self.table.read().drop("time")


def stream_sighting_attempts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay attempts and cards through `SightingAttempts`; unmatched attempts have no card."""
    return replay(
        SightingAttempts(output_folder(spark, out_dir)), data_dir, num_batches
    )
