"""Tests that writes are atomic and idempotent, and that file reads are lossless."""

import csv
import gzip
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from jobsieve.folders import Folder
from jobsieve.plans.applications import application_log
from jobsieve.plans.candidates import candidate_sync
from jobsieve.plans.configuration import config_validation
from jobsieve.plans.history import history_cleanup, history_upsert, upgrade_history
from jobsieve.plans.positions import position_upsert
from jobsieve.plans.selectors import selector_sync
from jobsieve.session import configured
from jobsieve.sinks.changelog import KeyedTable
from jobsieve.sinks.csv_backup import CsvBackup
from jobsieve.sinks.expiring import ExpiringTable
from jobsieve.sinks.tables import AppendTable, SnapshotTable
from jobsieve.sinks.timeline import TimeSpan, Timeline
from jobsieve.sources.files import (
    REDACTED_PASSWORD,
    read_log_files,
    read_workflow_files,
)
from jobsieve.sources.landed import MissingInputError, read_table
from jobsieve.workspace import materialize, scratch_scope
from tests.support import (
    at,
    to_multiset,
    create_df,
    group_records,
    land,
    collect_records,
)


def test_failed_write_preserves_previous_snapshot(spark, out):
    table = SnapshotTable(out / "table")
    table.write(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.write(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert table.read().count() == 3


def test_write_based_on_stale_version_is_rejected(spark, out):
    stale_writer = SnapshotTable(out / "table")
    concurrent_writer = SnapshotTable(out / "table")
    stale_df = stale_writer.read_or(spark.range(1))
    concurrent_writer.write(spark.range(2))
    with pytest.raises(FileExistsError):
        stale_writer.write(stale_df)
    assert stale_writer.read().count() == 2


def test_keyed_table_merges_each_batch_once_across_compactions(out):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = KeyedTable(out / "table", sum_by_key, compact_every=2)
    for batch_id, key in [(0, "a"), (1, "b"), (2, "a"), (3, "a"), (3, "repeated")]:
        table.upsert_once(
            create_df([(key, 10**batch_id)], "key string, value bigint"), batch_id
        )
    assert set(to_multiset(table.read())) == {("a", 1101), ("b", 10)}
    assert not any("batch=1" in file for file in table.read().inputFiles())


def test_timeline_prunes_batches_outside_lookback_window(out):
    timeline = Timeline(out / "table", "time")
    for batch_id, day in enumerate([0, 9, 1]):
        batch_df = create_df([(at(days=day),)], "time timestamp_ntz")
        timeline.append_span(batch_df, batch_id, TimeSpan(at(days=day), at(days=day)))
    recent_df = timeline.read_from(
        TimeSpan(at(days=10), at(days=11)), timedelta(days=1), 3, like=batch_df
    )
    assert to_multiset(recent_df) == {(at(days=9),): 1}
    assert not any("batch=0" in file for file in recent_df.inputFiles())


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scratch_file = materialize(spark.range(1)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in scratch_file
    assert not Folder(spark, scratch_file).exists()
    assert outer_df.count() == 2


@pytest.mark.parametrize(
    ("job", "table", "name"),
    [
        (application_log, AppendTable, "applications"),
        (candidate_sync, SnapshotTable, "candidates"),
        (
            history_cleanup,
            partial(ExpiringTable, key="id", time="date_extracted"),
            "history",
        ),
        (
            history_upsert,
            partial(ExpiringTable, key="id", time="date_extracted"),
            "history",
        ),
        (position_upsert, SnapshotTable, "positions"),
        (selector_sync, SnapshotTable, "selectors"),
    ],
)
def test_job_is_idempotent(spark, odd_dir, out, job, table, name):
    job(spark, odd_dir, out.path)
    first_result = to_multiset(table(out / name).read())
    job(spark, odd_dir, out.path)
    assert to_multiset(table(out / name).read()) == first_result


def test_history_upgrade_adds_columns_missing_from_legacy_schema(spark, odd_dir, out):
    history_df = read_table(spark, odd_dir, "extracted_jobs")
    legacy_df = history_df.select(*reversed(history_df.drop("apply_url").columns))
    upgraded_df = upgrade_history([legacy_df, history_df], out.path)
    expected = [
        *(row | {"generation": "new"} for row in collect_records(history_df)),
        *(
            row | {"generation": "old", "apply_url": None}
            for row in collect_records(history_df)
        ),
    ]
    assert (
        to_multiset(upgraded_df)
        == to_multiset(expected)
        == to_multiset(upgrade_history([upgraded_df], out.path))
    )


def test_csv_backup_round_trips_arbitrary_text(spark, tmp_path, out):
    titles = [
        '"',
        '""',
        "\\",
        '\\"',
        'a,"b"\n',
        "a\r\nb",
        "\r",
        " 007\t",
        "#x",
        "\0",
        "é" * 99_999,
    ]
    jobs = [
        {"id": str(n), "job_id": title, "title": title}
        for n, title in enumerate(titles)
    ]
    backup = CsvBackup(out / "backup")
    backup.append(
        read_table(spark, land(tmp_path / "in", extracted_jobs=jobs), "extracted_jobs")
    )
    assert sorted(row["title"] for row in collect_records(backup.read())) == sorted(
        titles
    )
    (csv_path,) = Path(out.path).rglob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [row["title"] for row in csv.DictReader(csv_file)] == titles


def test_validation_reports_missing_table_or_column(spark, odd_dir, tmp_path):
    with pytest.raises(MissingInputError, match="candidate_configs not found"):
        config_validation(spark, str(tmp_path))
    configs = pq.read_table(f"{odd_dir}/candidate_configs.parquet")
    pq.write_table(
        configs.drop_columns("keywords"), tmp_path / "candidate_configs.parquet"
    )
    with pytest.raises(MissingInputError, match="lacks the columns keywords"):
        config_validation(spark, str(tmp_path))


def test_read_log_files_preserves_line_order_across_splits(
    spark, tmp_path, any_group_size
):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 300)]
    (tmp_path / "a.log").write_text("\n".join(lines))
    (tmp_path / "b.log.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        rows = collect_records(read_log_files(spark, tmp_path).orderBy("line_id"))
    file_groups = group_records(rows, "log_file").values()
    assert [[row["line"] for row in file_rows] for file_rows in file_groups] == [
        lines,
        lines,
    ]
    assert len({row["line_id"] for row in rows}) == len(rows)


def test_read_workflow_files_parses_entries_and_redacts_passwords(spark, tmp_path):
    pytest.importorskip("yaml")
    # These are dummy credentials for this test.
    workflow_yaml = """
        settings:
          default_keywords: [AI, Data]
          distance_buckets: [5, 10]
          wait_time: 5
        candidates:
          - candidate_id: 7
            board_username: ada@mail.example
            board_password: made-up
            locations: [10001, Remote]
            run_extract_board_jobs: true
          - candidate_id: bo
            locations:
    """
    (tmp_path / "a.yaml").write_text(
        "workflow_id: 40\ncandidates: [{candidate_id: cy}]"
    )
    (tmp_path / "b.yaml").write_text(workflow_yaml)
    cy, ada, bo = collect_records(
        read_workflow_files(spark, tmp_path).orderBy("config_id")
    )
    assert [row["workflow_id"] for row in (cy, ada, bo)] == [40, 2, 2]
    assert (ada["candidate_id"], ada["locations"]) == ("7", ["10001", "Remote"])
    assert (ada["username"], ada["password"]) == ("ada@mail.example", REDACTED_PASSWORD)
    assert (ada["run_extract"], bo["run_extract"], bo["locations"]) == (
        True,
        None,
        None,
    )
    assert bo["settings"]["default_keywords"] == "AI,Data"
