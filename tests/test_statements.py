"""Tests that each job matches its reference SQL and uses physical plans that scale on a cluster."""

from jobsieve.catalog import jobs
from jobsieve.statements import load_statements
from tests.support import to_multiset, parametrize_runs

JOBS_WITH_SQL = [name for name in jobs() if name in load_statements()]

# Jobs that end in a single partition, mapped to what bounds that partition's row count.
SINGLE_PARTITION_JOBS = {
    "candidate_job_matches": "the newest fifteen jobs",
    "extraction_dry_run": "one row of counts per task",
    "newest_postings": "the newest fifteen jobs",
    "seen_set_growth": "one row per day",
}


@parametrize_runs(*JOBS_WITH_SQL)
def test_result_matches_reference_sql(run):
    assert to_multiset(run.rows) == to_multiset(run.expected[run.name])


@parametrize_runs(*jobs(), on=["odd"])
def test_plans_avoid_cross_joins_row_udfs_and_unbounded_single_partitions(run):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in run.plan
    assert "SinglePartition" not in run.plan or run.name in SINGLE_PARTITION_JOBS
    assert run.rows


@parametrize_runs("sequential_limits", "stream_error_bursts", "log_ingest", on=["odd"])
def test_threaded_and_streaming_write_plans_are_captured(run):
    plan_fragment = {"sequential_limits": "MapInPandas", "log_ingest": "REBALANCE"}.get(
        run.name, "Window"
    )
    assert plan_fragment in run.plan


@parametrize_runs("card_verdicts", on=["odd"])
def test_edge_case_dataset_covers_all_verdicts(run):
    assert len({row["verdict"] for row in run.rows}) == 9


@parametrize_runs("error_triage", on=["sample"])
def test_scan_uses_predicate_pushdown_and_column_pruning(run):
    assert "EqualTo(level,ERROR)" in run.plan
    assert (
        "struct<event_id:bigint,run_id:string,level:string,message:string>" in run.plan
    )


@parametrize_runs("position_records", "url_types", "redirect_unwrap", on=["sample"])
def test_row_level_jobs_do_not_shuffle(run):
    assert "Exchange" not in run.plan
