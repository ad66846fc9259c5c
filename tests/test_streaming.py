"""Tests that streaming results are unaffected by micro-batch boundaries or batch retries."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobsieve.sources.schemas import SCHEMAS
from jobsieve.streaming.attempts import SightingAttempts
from jobsieve.streaming.cards import HourlyCards, PositionFlush, SeenWithExpiry
from jobsieve.streaming.events import ErrorBursts, RunProgress
from jobsieve.streaming.replay import replay
from tests.support import ExpectedResults, create_arrow_table, at, to_multiset, card

# (streaming job class, reference SQL statement, whether input may arrive out of order)
STREAMS = [
    (SeenWithExpiry, "stream_seen_ttl", False),
    (PositionFlush, "stream_position_flush", True),
    (HourlyCards, "stream_hourly_cards", True),
    (RunProgress, "stream_run_progress", True),
    (ErrorBursts, "stream_error_bursts", True),
    (SightingAttempts, "stream_sighting_attempts", True),
]

# Fractional row range of each input batch. Ranges overlap so duplicates arrive in later batches.
BATCH_RANGES = [(0, 0.3), (0.29, 0.8), (0.79, 1)]


def deliver(
    data_dir: str, table_name: str, feed_dir: Path, batch_index: int, shuffled: bool
) -> None:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    if shuffled:
        rows = rows.take(Random(0).sample(range(len(rows)), len(rows)))
    else:
        rows = rows.sort_by([("landed_at", "ascending"), ("card_id", "ascending")])
    start, end = (round(fraction * len(rows)) for fraction in BATCH_RANGES[batch_index])
    (feed_dir / table_name).mkdir(parents=True, exist_ok=True)
    pq.write_table(rows[start:end], feed_dir / table_name / f"{batch_index}.parquet")


@pytest.mark.parametrize(("stream", "statement", "shuffled"), STREAMS)
def test_batch_failing_after_write_is_not_double_counted(
    odd_dir, tmp_path, out, stream, statement, shuffled
):
    class FailingStream(stream):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("killed before the checkpoint")

    feed_dir = tmp_path / "feeds"
    for batch_index in range(len(BATCH_RANGES)):
        for table_name in stream.feeds:
            deliver(odd_dir, table_name, feed_dir, batch_index, shuffled)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="killed"):
                FailingStream(out).start(feed_dir).awaitTermination()
            assert not stream(out).result().isEmpty()
        else:
            stream(out).start(feed_dir).awaitTermination()
    assert to_multiset(stream(out).result()) == to_multiset(
        ExpectedResults(odd_dir)[statement]
    )


def test_interrupted_replay_resumes_from_failed_batch(odd_dir, out):
    class FailingRunProgress(RunProgress):
        def store(self, batch_df, batch_id):
            if batch_id == 1:
                raise RuntimeError("stopped")
            super().store(batch_df, batch_id)

    with pytest.raises(StreamingQueryException, match="stopped"):
        replay(FailingRunProgress(out), odd_dir)
    assert to_multiset(replay(RunProgress(out), odd_dir)) == to_multiset(
        ExpectedResults(odd_dir)["stream_run_progress"]
    )


def test_query_runs_in_caller_session_without_changing_config(
    spark, odd_dir, tmp_path, out
):
    deliver(odd_dir, "run_events", tmp_path, 0, shuffled=True)
    original_conf = spark.conf.getAll
    query = RunProgress(out).start(tmp_path, every="1 second")
    try:
        assert query.id in [active_query.id for active_query in spark.streams.active]
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        assert not query.recentProgress[0].stateOperators
    finally:
        query.stop()


def follow(job, feed_dir: Path, **rows_by_table: list[dict]) -> None:
    """Write a new file to each of the job's feeds, then process all available input."""
    for table_name in job.feeds:
        (feed_dir / table_name).mkdir(parents=True, exist_ok=True)
        file_path = (
            feed_dir
            / table_name
            / f"{len([*(feed_dir / table_name).iterdir()])}.parquet"
        )
        pq.write_table(
            create_arrow_table(rows_by_table.get(table_name, []), SCHEMAS[table_name]),
            file_path,
        )
    job.start(feed_dir).awaitTermination()


def test_card_arriving_two_days_late_is_counted_once(tmp_path, out):
    job, late_card = HourlyCards(out), card(1)
    for cards in (
        [card(2, seen_at=at(days=2))],
        [late_card],
        [late_card, card(3, seen_at=at(days=2))],
    ):
        follow(job, tmp_path / "feeds", job_cards=cards)
    assert to_multiset(job.result(), "hour_start", "cards") == {
        (at(), 1): 1,
        (at(days=2), 2): 1,
    }


def test_unmatched_attempt_is_stored_then_retracted_when_card_arrives(tmp_path, out):
    job = SightingAttempts(out)
    attempt = {
        "attempt_id": 9,
        "run_id": "run",
        "job_id": "7",
        "attempted_at": at(hours=2),
    }
    follow(job, tmp_path / "feeds", apply_attempts=[attempt])
    assert to_multiset(job.table.changes.read(0), "attempt_id", "card_id", "sign") == {
        (9, None, 1): 1
    }
    follow(job, tmp_path / "feeds", job_cards=[card(1, "7")])
    assert set(to_multiset(job.table.changes.read(1), "card_id", "sign")) == {
        (None, -1),
        (1, 1),
    }
    assert to_multiset(job.result(), "attempt_id", "card_id") == {(9, 1): 1}


def test_late_error_recomputes_only_affected_bursts(tmp_path, out):
    job = ErrorBursts(out)
    base_event = {"candidate_id": "ada", "level": "ERROR"}
    for minutes in ([0, 10, 12, 30], [11]):
        events = [
            base_event | {"event_id": minute, "ts": at(minutes=minute)}
            for minute in minutes
        ]
        follow(job, tmp_path / "feeds", run_events=events)
    changes = to_multiset(job.bursts.changes.read(1), "burst_start", "errors", "sign")
    first_start = at(minutes=10)
    second_start = at(minutes=12)
    assert set(changes) == {
        (first_start, 1, -1),
        (second_start, 1, -1),
        (first_start, 3, 1),
    }


def test_backlog_is_processed_in_size_limited_batches(odd_dir, tmp_path, out):
    for batch_index in (0, 2):
        deliver(odd_dir, "run_events", tmp_path, batch_index, shuffled=True)
    RunProgress(out).start(tmp_path, batch_bytes=1).awaitTermination()
    assert RunProgress(out).table.batches.numbers() == [0, 1]
