"""Test that each sink receives positions once and that invalid records do not fail a batch."""

import io
import json
import sqlite3
from contextlib import closing
from functools import partial
from pathlib import Path
from urllib.error import HTTPError
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException

from jobsieve.plans.positions import REFRESHED_COLUMNS
from jobsieve.plans.publishing import (
    export_to_database,
    export_to_endpoint,
    position_publish,
)
from jobsieve.session import configured
from jobsieve.settings import DELIVERY_CONNECTIONS, STORES_AS_OF
from jobsieve.sinks.delivery import BulkEndpoint, DatabaseTable
from jobsieve.sinks.tables import AppendTable
from jobsieve.sources.landed import read_table
from tests.support import (
    ExpectedResults,
    to_multiset,
    land,
    collect_records,
    reported,
    parametrize_runs,
)


def documents(out_dir: Path) -> dict[str, list[dict]]:
    """Return the published positions, keyed by document name."""
    table_dir = out_dir / "published_positions"
    return {
        f"{file.parent.relative_to(table_dir)}#{line_no}": json.loads(line)["positions"]
        for file in table_dir.glob("batch=*/*/part-*")
        for line_no, line in enumerate(file.open(), start=1)
    }


@parametrize_runs("position_publish")
def test_each_record_is_published_or_quarantined(run):
    positions = {row.pop("id"): row for row in run.expected["position_records"]}
    assert sorted(row["id"] for row in run.rows) == sorted(positions)
    expected, rejected = {}, []
    for row in run.rows:
        position = positions[row["id"]]
        blank_fields = [
            name
            for name in ("source_uid", "title", "job_url")
            if not position[name].strip()
        ]
        assert row["reason"] == (f"no_{blank_fields[0]}" if blank_fields else None)
        assert row["outcome"] == ("quarantined" if blank_fields else "published")
        if blank_fields:
            rejected.append(position | {"id": row["id"], "reason": row["reason"]})
        else:
            expected.setdefault(row["document"], []).append(position)
    actual = {
        name: to_multiset(records) for name, records in documents(run.out_dir).items()
    }
    assert actual == {name: to_multiset(records) for name, records in expected.items()}
    quarantine = AppendTable(run.out / "quarantined_positions")
    assert to_multiset(quarantine.read()) == to_multiset(rejected)
    counts = {"published": len(positions) - len(rejected), "quarantined": len(rejected)}
    assert reported(run.out_dir, run.name) == counts


def test_publish_is_idempotent_after_interruption(spark, odd_dir, out, monkeypatch):
    original_append = AppendTable.append

    def interrupt_quarantine_append(table, *args):
        if "quarantined" in table.folder.path:
            raise KeyboardInterrupt
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AppendTable, "append", interrupt_quarantine_append)
        position_publish(spark, odd_dir, out.path)
    outcomes = to_multiset(position_publish(spark, odd_dir, out.path), "outcome")
    assert sum(map(len, documents(Path(out.path)).values())) == outcomes["published",]
    assert (
        AppendTable(out / "quarantined_positions").read().count()
        == outcomes["quarantined",]
    )


def test_database_export_matches_upsert_except_for_rejected_rows(
    spark, odd_dir, tmp_path, out
):
    expected = ExpectedResults(odd_dir)
    columns = read_table(spark, odd_dir, "job_positions").columns

    def to_db_rows(rows: list[dict]) -> set[tuple]:
        return {tuple(row[name] and str(row[name]) for name in columns) for row in rows}

    connect = partial(sqlite3.connect, str(tmp_path / "backend.db"), timeout=60)
    with closing(connect()) as conn, conn:
        constraints = (
            "CHECK (job_url IS NOT 'no link'), PRIMARY KEY (source, source_uid)"
        )
        conn.execute(f"CREATE TABLE position ({', '.join(columns)}, {constraints})")
        insert_sql = f"INSERT INTO position VALUES ({', '.join('?' * len(columns))})"
        conn.executemany(insert_sql, to_db_rows(expected["job_positions"]))

    jobs_df = read_table(spark, odd_dir, "extracted_jobs")
    invalid_job = {"id": "bad", "job_id": "bad", "apply_url": "no link"}
    invalid_df = read_table(
        spark, land(tmp_path / "bad", extracted_jobs=[invalid_job]), "extracted_jobs"
    )
    results_df = export_to_database(
        jobs_df.union(invalid_df), connect, "sqlite", STORES_AS_OF, out.path
    )

    rejected_uids = {
        row["source_uid"]
        for row in collect_records(results_df)
        if row["outcome"] == "refused"
    }
    with closing(connect()) as conn:
        actual_rows = set(conn.execute("SELECT * FROM position"))
    expected_rows = to_db_rows(expected["position_upsert"])
    assert "bad" in rejected_uids
    assert {row[1] for row in actual_rows ^ expected_rows} <= rejected_uids
    assert len(rejected_uids) < 5 < to_multiset(results_df, "outcome")["alone",]


@pytest.mark.parametrize(
    ("dialect", "ending"),
    [
        ("mysql", "VALUES (%s, %s) ON DUPLICATE KEY UPDATE status = VALUES(status)"),
        (
            "postgresql",
            "VALUES (%s, %s) ON CONFLICT (uid) DO UPDATE SET status = excluded.status",
        ),
    ],
)
def test_upsert_statements(dialect, ending):
    table = DatabaseTable(dict, "position", ["uid"], REFRESHED_COLUMNS[:1], dialect)
    assert (
        table.statement(["uid", "status"])
        == f"INSERT INTO position (uid, status) {ending}"
    )


@pytest.fixture
def post_three_jobs(spark, tmp_path, out):
    """Post to a fake service that records accepted positions on disk and rejects blank titles."""
    records = [
        {"id": n, "job_id": n, "title": title}
        for n, title in zip("123", ["a", "b", " "])
    ]
    jobs_df = read_table(
        spark, land(tmp_path / "in", extracted_jobs=records), "extracted_jobs"
    )

    def post(bulk_status: int):
        def handle_request(request, timeout):
            body = json.loads(request.data)
            is_bulk = request.full_url == "https://backend.example/positions/bulk"
            status = bulk_status if is_bulk else 201 if body["title"] else 422
            if status >= 400 or request.get_header("X-tenant") != "test":
                raise HTTPError(request.full_url, status, "", {}, io.BytesIO(b"no"))
            for position in body.get("positions", [body]):
                (tmp_path / f"{position['source_uid']}.{uuid4().hex}.taken").touch()
            return io.BytesIO()

        get_headers = partial(dict, {"X-Tenant": "test"})
        endpoint = BulkEndpoint(
            "https://backend.example/positions/",
            get_headers,
            open_request=handle_request,
        )
        with configured(spark, {DELIVERY_CONNECTIONS.key: 1}):
            results_df = export_to_endpoint(jobs_df, endpoint, out.path)
        accepted_uids = sorted(file.name[0] for file in tmp_path.glob("*.taken"))
        return to_multiset(results_df, "outcome", "error"), accepted_uids

    return post


def test_accepted_batch_is_sent_once(post_three_jobs):
    assert post_three_jobs(201) == ({("in_batch", None): 3}, ["1", "2", "3"])


def test_rejected_batch_is_retried_per_record(post_three_jobs):
    assert post_three_jobs(404) == (
        {("alone", None): 2, ("refused", "422 no"): 1},
        ["1", "2"],
    )


def test_server_error_fails_job(post_three_jobs):
    with pytest.raises(PySparkException, match="503"):
        post_three_jobs(503)
