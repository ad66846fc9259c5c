"""Backfill multiple days of cards in one job, with the same result as daily runs."""

from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from jobsieve.functions.times import (
    ONE_MICROSECOND,
    to_calendar_date,
    timestamp_literal,
)
from jobsieve.operators.spacing import throttle_per_key, drop_within_gap
from jobsieve.plans.cards import SEEN_ORDER
from jobsieve.plans.screening import read_cards_and_entries, with_eligibility
from jobsieve.settings import RETENTION
from jobsieve.sinks.tables import AppendTable
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize, output_folder


def replay_saves(eligible: DataFrame, prior_saves: DataFrame) -> DataFrame:
    """Return the eligible cards whose job was not already saved within the retention period.

    ``prior_saves`` holds the existing saves as ``(job_id, seen_at)`` rows.
    """
    last_saves = prior_saves.groupBy("job_id").agg(F.max("seen_at").alias("seen_at"))
    min_gap = RETENTION + ONE_MICROSECOND
    outside_retention = drop_within_gap(
        eligible, last_saves, "job_id", "seen_at", min_gap
    )
    saved = throttle_per_key(
        outside_retention, "job_id", SEEN_ORDER, "seen_at", min_gap
    )
    is_resaved = col("remembered") | (col("turn") > 1)
    return saved.select(*eligible.columns, is_resaved.alias("resaved"))


def get_current_saves(backfill_table: AppendTable) -> DataFrame:
    """Return the saved cards, reading each day from the latest batch starting on or before it."""
    batch_dfs, superseded_from = [], date.max
    for batch in reversed(backfill_table.numbers()):
        batch_dfs.append(
            backfill_table.read(batch).filter(col("day") < lit(superseded_from))
        )
        from_day = backfill_table.note(batch)["from_day"]
        if from_day is None:
            break
        superseded_from = min(superseded_from, date.fromisoformat(from_day))
    return reduce(DataFrame.unionByName, batch_dfs)


def daily_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_day: date | None = None,
) -> DataFrame:
    """Write the cards that daily runs would save, partitioned by day, and return daily counts.

    Restarting at ``from_day`` keeps earlier days as stored and replaces that day and all later ones.
    """
    backfill_table = AppendTable(output_folder(spark, out_dir) / "backfill", ["day"])
    batch = backfill_table.next_number()
    screened = with_eligibility(*read_cards_and_entries(spark, data_dir))
    screened = screened.select(
        "job_id", "candidate_id", *SEEN_ORDER, "eligible"
    ).distinct()
    screened = materialize(screened).withColumn("day", to_calendar_date("seen_at"))

    eligible = screened.filter("eligible").drop("eligible")
    history = read_table(spark, data_dir, "extracted_jobs")
    prior_saves = history.select("job_id", col("date_extracted").alias("seen_at"))
    metadata = {"from_day": None}
    if from_day and backfill_table.numbers():
        metadata = {"from_day": from_day.isoformat()}
        retained_saves = get_current_saves(backfill_table).filter(
            col("day") < lit(from_day)
        )
        prior_saves = prior_saves.union(retained_saves.select("job_id", "seen_at"))
        eligible = eligible.filter(
            col("seen_at") >= timestamp_literal(datetime.combine(from_day, time()))
        )
    backfill_table.append(
        replay_saves(eligible, prior_saves).hint("rebalance", "day"), batch, metadata
    )

    daily_cards = screened.groupBy("day").agg(
        count("*").alias("cards"), count_if("eligible").alias("eligible")
    )
    daily_saves = get_current_saves(backfill_table).groupBy("day")
    daily_saves = daily_saves.agg(
        count("*").alias("saved"), count_if("resaved").alias("resaved")
    )
    return daily_cards.join(daily_saves, "day", "left").fillna(0)
