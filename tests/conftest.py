"""Shared fixtures for the Spark session, test datasets and job runs."""

import os
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from jobsieve.catalog import jobs
from jobsieve.folders import Folder
from jobsieve.session import build_session, configured
from jobsieve.settings import MAX_GROUP_ROWS
from tests.odd_tables import generate_edge_case_tables
from tests.support import ExpectedResults, JobRun, land, collect_records

# Process the edge-case tables like large tables on a cluster: skewed groups are split and broadcast
# joins are disabled. The time zone has a daylight saving gap, which must not affect results.
CLUSTER_LIKE_CONF = {
    MAX_GROUP_ROWS.key: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/New_York",
}

MAX_CONCURRENT_JOBS = 6
SAMPLE_SCALES = {"sample": "sf0.01", "larger": "sf0.1"}

# Spark local property, inherited by the threads and streaming queries that a job starts.
WATCHED_JOB_KEY = "tests.watchedJob"


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return land(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture(params=[100_000, 7], ids=["whole_groups", "hot_groups_cut_up"])
def any_group_size(spark, request):
    with configured(spark, {MAX_GROUP_ROWS.key: request.param}):
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_written(spark: SparkSession) -> Iterator[dict[str, list[str]]]:
    """Capture the physical plan of every write by each watched job, including scratch tables."""
    plans = defaultdict(list)
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def write_with_plan_capture(df: DataFrame):
        if job_name := spark.sparkContext.getLocalProperty(WATCHED_JOB_KEY):
            plans[job_name].append(get_executed_plan(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(write_with_plan_capture))
        yield plans


@pytest.fixture(scope="session")
def all_runs(spark, request, odd_dir, tmp_path_factory) -> dict[tuple, Future]:
    """Run the jobs required by the selected tests concurrently, once per dataset."""
    data_dirs = {"odd": odd_dir, "empty": land(tmp_path_factory.mktemp("empty"))}
    if sample_dir := os.environ.get("TEST_DATA_DIR"):
        data_dirs |= {
            dataset: f"{sample_dir}/{scale}" for dataset, scale in SAMPLE_SCALES.items()
        }
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    run_keys = sorted(
        {spec.params["run"] for spec in callspecs if spec and "run" in spec.params}
    )
    output_root = tmp_path_factory.mktemp("runs")
    entry_points = jobs()
    runs = {}

    def run_job(dataset: str, name: str, expected: ExpectedResults) -> JobRun:
        job = entry_points[name]
        out_dir = output_root / dataset / name
        options = {"out_dir": str(out_dir)} if "out_dir" in job.__annotations__ else {}
        spark.sparkContext.setLocalProperty(
            WATCHED_JOB_KEY, name if dataset == "odd" else None
        )
        result_df = job(spark, data_dirs[dataset], **options)
        plans = "\n".join([*write_plans[name], get_executed_plan(result_df)])
        return JobRun(name, collect_records(result_df), plans, out_dir, expected)

    for dataset in sorted(data_dirs.keys() & dict(run_keys)):
        expected, conf = ExpectedResults(data_dirs[dataset]), (
            CLUSTER_LIKE_CONF if dataset == "odd" else {}
        )
        with (
            configured(spark, conf),
            plans_written(spark) as write_plans,
            ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool,
        ):
            runs |= {
                key: pool.submit(run_job, *key, expected)
                for key in run_keys
                if key[0] == dataset
            }
    return runs


@pytest.fixture
def run(request, all_runs) -> JobRun:
    if request.param[0] in SAMPLE_SCALES:
        request.getfixturevalue("samples")
    return all_runs[request.param].result()
