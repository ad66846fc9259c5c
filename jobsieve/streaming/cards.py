"""Streaming jobs for result cards, which arrive in ``landed_at`` order."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from jobsieve.functions.cards import classify_apply_method, apply_url, is_easy_apply
from jobsieve.functions.times import ONE_MICROSECOND, truncate_to_hour
from jobsieve.functions.urls import classify_apply_url
from jobsieve.operators.groups import first_per_group
from jobsieve.operators.spacing import throttle_per_key, drop_within_gap
from jobsieve.plans.cards import (
    ID_INPUT_COLUMNS,
    RECORD_INPUT_COLUMNS,
    get_identified_cards,
    build_job_records,
)
from jobsieve.plans.positions import position_fields
from jobsieve.settings import RETENTION
from jobsieve.sinks.timeline import Timeline, materialize_with_span
from jobsieve.streaming.feeds import KeyedStreamJob, StreamJob
from jobsieve.streaming.replay import DEFAULT_NUM_BATCHES, replay
from jobsieve.workspace import output_folder

ARRIVAL_ORDER = ["landed_at", "card_id"]

LATENESS_THRESHOLD = timedelta(hours=1)

# Position fields that are taken from the job's first card.
FIRST_CARD_FIELDS = (
    "source_uid title company_name location country job_url status".split()
)


class SeenWithExpiry(StreamJob):
    """Drops a card if its posting was accepted within the retention period before ``seen_at``.

    The table of accepted cards also serves as the state store. Keyed streaming state would route
    every card of a promoted posting through one task; `throttle_per_key` avoids that skew.
    """

    name = "accepted_cards"
    feeds = {"job_cards": [*ID_INPUT_COLUMNS, *ARRIVAL_ORDER, "seen_at"]}

    @cached_property
    def table(self) -> Timeline:
        return Timeline(self.out / self.name, "seen_at")

    def transform(self, cards: DataFrame) -> DataFrame:
        return get_identified_cards(cards).select(
            "card_id", "job_id", "seen_at", "landed_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        min_gap = RETENTION + ONE_MICROSECOND
        cards, span = materialize_with_span(batch_df, "seen_at")
        unexpired = self.table.read_from(span, RETENTION, batch_id, like=cards)
        last_accepted = unexpired.groupBy("job_id").agg(
            F.max("seen_at").alias("seen_at")
        )
        eligible = drop_within_gap(cards, last_accepted, "job_id", "seen_at", min_gap)
        accepted = throttle_per_key(
            eligible, "job_id", ARRIVAL_ORDER, "seen_at", min_gap
        )
        self.table.append_span(accepted.select(*batch_df.columns), batch_id, span)

    def result(self) -> DataFrame:
        return self.table.read()


class PositionFlush(KeyedStreamJob):
    """Upserts one position per job from its first card; the latest sets update time and URL type.

    Cards are ordered by ``landed_at``, so duplicates and late-arriving files are handled correctly.
    """

    name = "live_positions"
    feeds = {"job_cards": [*ID_INPUT_COLUMNS, *RECORD_INPUT_COLUMNS, "landed_at"]}

    def transform(self, cards: DataFrame) -> DataFrame:
        return get_identified_cards(cards).select(
            "job_id", "landed_at", *RECORD_INPUT_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = F.max(
            struct(*ARRIVAL_ORDER, classify_apply_method().alias("how"), "apply_button")
        )
        jobs = build_job_records(
            first_per_group(batch_df, ["job_id"], ARRIVAL_ORDER, last=latest)
        )
        latest_url = apply_url(col("last.how"), col("last.apply_button"))
        positions = jobs.select(
            *ARRIVAL_ORDER, "last", latest_url.alias("link"), *position_fields()
        )
        positions = positions.select(
            *FIRST_CARD_FIELDS,
            classify_apply_url("link", col("last.how") == "easy").alias("job_url_type"),
            col("landed_at").alias("created_at"),
            col("last.landed_at").alias("updated_at"),
            col("card_id").alias("first_card"),
            col("last.card_id").alias("last_card"),
        )
        self.table.upsert_once(positions, batch_id)

    def combine(self, df: DataFrame) -> DataFrame:
        update_cols = ["updated_at", "last_card", "job_url_type"]
        latest = F.max(struct(*update_cols))
        merged = first_per_group(
            df, ["source_uid"], ["created_at", "first_card"], last=latest
        )
        return merged.withColumns(
            {name: col("last")[name] for name in update_cols}
        ).drop("last")

    def result(self) -> DataFrame:
        return self.table.read().drop("first_card", "last_card")


class HourlyCards(KeyedStreamJob):
    """Counts cards by keyword and ``seen_at`` hour, with no cutoff for late-arriving data."""

    name = "hourly_cards"
    feeds = {"job_cards": [*ARRIVAL_ORDER, "seen_at", "keyword", "card_text"]}

    def transform(self, cards: DataFrame) -> DataFrame:
        is_late = col("landed_at") > col("seen_at") + lit(LATENESS_THRESHOLD)
        return cards.select(
            *ARRIVAL_ORDER,
            truncate_to_hour("seen_at").alias("hour_start"),
            "keyword",
            lit(1).cast("bigint").alias("cards"),
            is_easy_apply().cast("bigint").alias("easy_cards"),
            is_late.cast("bigint").alias("late_cards"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rows, _ = self.first_arrivals(batch_df, "landed_at", batch_id)
        self.table.upsert_once(new_rows.drop(*ARRIVAL_ORDER), batch_id)

    def combine(self, df: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in ("cards", "easy_cards", "late_cards")
        )
        return df.groupBy("hour_start", "keyword").agg(*totals)


def stream_seen_ttl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the landed cards through `SeenWithExpiry` and return the accepted cards."""
    return replay(SeenWithExpiry(output_folder(spark, out_dir)), data_dir, num_batches)


def stream_position_flush(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the landed cards through `PositionFlush` and return the position table."""
    return replay(PositionFlush(output_folder(spark, out_dir)), data_dir, num_batches)


def stream_hourly_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the landed cards through `HourlyCards` and return the counts."""
    return replay(HourlyCards(output_folder(spark, out_dir)), data_dir, num_batches)
