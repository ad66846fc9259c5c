"""Test that the CLI exposes every job and forwards its options."""

import os
import re
import signal
from pathlib import Path
from threading import Timer

import pytest

from jobsieve.catalog import jobs
from jobsieve.cli import build_parser, main
from jobsieve.session import interruptible
from jobsieve.streaming.events import RunProgress
from tests.support import at, to_multiset, land, reported


def test_every_job_is_a_documented_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in jobs().items())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(jobs()) <= set(re.findall(r"`(\w+)`", readme))


def test_job_that_writes_requires_out_dir():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["history_cleanup", "--data-dir", "in"])


def test_options_are_forwarded_to_job(spark, tmp_path, out):
    history = [{"id": str(age), "date_extracted": at(days=-age)} for age in range(4)]
    dir_args = [
        "--data-dir",
        land(tmp_path / "in", extracted_jobs=history),
        "--out-dir",
        out.path,
    ]
    result_path = str(tmp_path / "result")
    main(
        [
            "history_cleanup",
            *dir_args,
            "--now",
            "2025-02-01",
            "--days",
            "1",
            "--save",
            result_path,
        ]
    )
    assert set(to_multiset(spark.read.parquet(result_path), "id")) == {("0",), ("1",)}
    assert reported(out.path, "history_cleanup")["deleted"] == 2


def test_log_files_are_landed_and_ingested(tmp_path, out, capsys):
    log_file = tmp_path / "worker.log"
    log_file.write_text(
        "2025-02-01 10:00:00 ERROR   step=save message=boom\n  in frame\n"
    )
    data_dir_args = ["--data-dir", str(tmp_path / "in")]
    main(["land", "log_lines", "--files", str(log_file), *data_dir_args])
    main(["log_ingest", *data_dir_args, "--out-dir", out.path])
    assert "boom\\n  in frame" in capsys.readouterr().out


def test_follow_processes_available_data_and_exits(tmp_path, out):
    event = {"event_id": 1, "run_id": "run", "ts": at(), "event": "run_ok"}
    events_file = Path(land(tmp_path / "in", run_events=[event])) / "run_events.parquet"
    feed_dir = tmp_path / "feeds" / "run_events"
    feed_dir.mkdir(parents=True)
    (feed_dir / "first.parquet").write_bytes(events_file.read_bytes())
    main(
        [
            "follow",
            "run_progress",
            "--feed-dir",
            str(feed_dir.parent),
            "--out-dir",
            out.path,
        ]
    )
    assert to_multiset(RunProgress(out).result(), "run_id", "status") == {
        ("run", "success"): 1
    }


def test_sigint_interrupts_spark_job_and_leaves_session_usable(spark):
    slow_df = spark.range(600, numPartitions=1).selectExpr(
        "reflect('java.lang.Thread', 'sleep', 99L)"
    )
    with interruptible(spark), pytest.raises(KeyboardInterrupt):
        Timer(2, os.kill, [os.getpid(), signal.SIGINT]).start()
        slow_df.write.format("noop").mode("append").save()
    assert spark.range(3).count() == 3
