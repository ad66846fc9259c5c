"""Helpers for writing small tables, running jobs and comparing rows."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobsieve.folders import Folder
from jobsieve.reporting import read_last_report
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.schemas import SCHEMAS
from jobsieve.statements import steps

START = datetime(2025, 2, 1)

DATA_SETS = ("sample", "odd", "empty")


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    column_names = StructType.fromDDL(schema).names
    table = create_arrow_table([dict(zip(column_names, row)) for row in rows], schema)
    return SparkSession.active().createDataFrame(table, schema)


def land(folder: Path, **tables: list[dict]) -> str:
    """Write all landing tables as Parquet. Omitted tables are empty; omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def evaluate(expression: Column, rows: Iterable[tuple], schema: str) -> list:
    """Evaluate a column expression on each row and return the values in input order."""
    results = create_df(rows, schema).select(expression.alias("value")).collect()
    return [row.asDict(recursive=True)["value"] for row in results]


def to_multiset(rows: Iterable[dict] | DataFrame, *columns: str) -> Counter:
    """Convert rows to a multiset of ``columns`` tuples (default: all columns, sorted by name)."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return round(value, 9)
        return repr(value) if isinstance(value, list | dict) else value

    rows = collect_records(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(normalize(row[c]) for c in columns or sorted(row)) for row in rows
    )


def group_records(rows: Iterable[dict], *keys: str) -> dict[object, list[dict]]:
    groups = {}
    for row in rows:
        key = tuple(row[name] for name in keys)
        groups.setdefault(key if len(keys) > 1 else key[0], []).append(row)
    return groups


def reported(out_dir: Path, job: str) -> dict:
    return read_last_report(Folder(SparkSession.active(), str(out_dir)), job)


def read_stored_text(folder: Path) -> str:
    """Read all files under a folder into one string, decoding Parquet files."""
    files = [file for file in folder.rglob("*") if file.is_file()]
    return "".join(
        (
            str(pq.ParquetFile(file).read().to_pylist())
            if file.suffix == ".parquet"
            else file.read_text(errors="replace")
        )
        for file in files
    )


class ExpectedResults:
    """A folder's landing tables and the results of the reference SQL run on them in DuckDB."""

    def __init__(self, data_dir: str):
        self.database = duckdb.connect(config={"memory_limit": "4GB", "threads": 4})
        for name in SCHEMAS:
            self.database.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def __getitem__(self, name: str) -> list[dict]:
        if name in SCHEMAS:
            return (
                self.database.sql(f"SELECT DISTINCT * FROM {name}")
                .to_arrow_table()
                .to_pylist()
            )
        for step, query in steps(name).items():
            self.database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {query}")
        return self.database.table(name).to_arrow_table().to_pylist()


@dataclass
class JobRun:
    """A job's returned rows and written output, with the expected results for its input."""

    name: str
    rows: list[dict]
    plan: str
    out_dir: Path
    expected: ExpectedResults

    @property
    def out(self) -> Folder:
        return Folder(SparkSession.active(), str(self.out_dir))

    def stored(self, table: str) -> list[dict]:
        return collect_records(SnapshotTable(self.out / table).read())


def parametrize_runs(*job_names: str, on: Iterable[str] = DATA_SETS):
    """Parametrize the ``run`` fixture with a `JobRun` for each job and dataset."""
    cases = [
        pytest.param((dataset, name), id=f"{name}-{dataset}")
        for name in job_names
        for dataset in on
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


def card(card_id: int, job_id: str | None = None, **columns: object) -> dict:
    """Build a default job card for candidate 'ada', seen ``card_id`` minutes after `START`."""
    seen_at = columns.get("seen_at", at(minutes=card_id))
    return {
        "card_id": card_id,
        "run_id": "run",
        "candidate_id": "ada",
        "keyword": "Data",
        "search_location": "10001",
        "distance": 5,
        "page_id": 1,
        "page_start": 0,
        "pos": card_id,
        "seen_at": seen_at,
        "landed_at": seen_at,
        "attr_id": job_id,
        "card_text": "Data Engineer\nAcme\nAustin, TX",
    } | columns


def entry(config_id: int = 1, candidate_id: str = "ada", **columns: object) -> dict:
    """Build an active candidate config entry."""
    return {
        "config_id": config_id,
        "workflow_id": 1,
        "candidate_id": candidate_id,
        "keywords": ["Data"],
        "run_extract": True,
    } | columns
