"""Job applications: the apply queue, attempt log, rate limiting and stored form answers."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    min_by,
    posexplode,
    size,
    split_part,
    struct,
    when,
)

from jobsieve.functions.text import (
    WORD_CHARACTER,
    regexp_extract_or_null,
    or_default,
    null_to_empty,
)
from jobsieve.functions.times import timestamp_literal, whole_seconds_between
from jobsieve.operators.groups import first_per_group, last_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.running import (
    RunningLast,
    RunningMin,
    running_count_if,
    with_running_aggregates,
)
from jobsieve.operators.spacing import throttle_per_key
from jobsieve.plans.cards import SEEN_ORDER, get_identified_cards
from jobsieve.plans.screening import read_cards_and_entries
from jobsieve.reporting import report
from jobsieve.settings import FEEDS_AS_OF
from jobsieve.sinks.tables import AppendTable, SnapshotTable
from jobsieve.sources.landed import read_table, read_tables
from jobsieve.workspace import output_folder

ATTEMPT_ORDER = ["attempted_at", "attempt_id"]

APPLIED_BADGE = "Applied"
RECENT_DAYS = 2

# Fallback for attempts that have no candidate id.
DEFAULT_CANDIDATE_ID = "default"

# Per-run rate limits: the maximum number of applications and the minimum interval between them.
MAX_APPLICATIONS = 10
COOLDOWN_SECONDS = 90

# A posting's page is titled "(3) Job | Company | Board", where (3) counts unread notifications.
TITLE_SEPARATOR = " | "
COMPANY_PATTERN = rf"({WORD_CHARACTER}[^\n]*)"
JOB_PATTERN = rf"(?U)\(?\d?\)?\s?{COMPANY_PATTERN}"


def build_queue_decisions(cards: DataFrame, entries: DataFrame) -> DataFrame:
    """Assign an action per run, keyword, location and job, and number each run's queued jobs."""
    posting_key = ["run_id", "keyword", "search_location", "job_id"]
    sightings = get_identified_cards(cards).select(
        *posting_key, *SEEN_ORDER, "candidate_id", "card_text"
    )
    first_sightings = first_per_group(sightings, posting_key, SEEN_ORDER)
    action = (
        when(col("card_text").contains(APPLIED_BADGE), "already_applied")
        .when(array_contains("block_words", col("card_text")), "blocked")
        .otherwise("apply")
    )
    decisions = lookup_join(
        first_sightings, entries.select("candidate_id", "block_words"), ["candidate_id"]
    )
    decisions = decisions.select(*posting_key, *SEEN_ORDER, action.alias("action"))
    should_apply = col("action") == "apply"
    queued = with_running_aggregates(
        decisions, ["run_id"], SEEN_ORDER, ahead=running_count_if(should_apply)
    )
    queue_position = when(should_apply, col("ahead") + 1).cast("int")
    return queued.select(
        *posting_key, "card_id", "action", queue_position.alias("turn")
    )


def apply_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decide which postings to apply to, write those to the queue, and return all decisions."""
    decisions = build_queue_decisions(*read_cards_and_entries(spark, data_dir))
    queue = SnapshotTable(output_folder(spark, out_dir) / "apply_queue")
    queue.write(decisions.filter(col("action") == "apply").drop("action"))
    return decisions


def build_application_log(attempts: DataFrame) -> DataFrame:
    """Convert attempts to application log rows, parsing job and company from the page title."""

    def extract_from_title(part_number: int, pattern: str) -> Column:
        return regexp_extract_or_null(
            split_part("page_title", lit(TITLE_SEPARATOR), lit(part_number)), pattern
        )

    return attempts.select(
        "attempt_id",
        "attempted_at",
        "job_id",
        extract_from_title(1, JOB_PATTERN).alias("job"),
        extract_from_title(2, COMPANY_PATTERN).alias("company"),
        (null_to_empty("button_text") != "").alias("attempted"),
        "succeeded",
        or_default("candidate_id", DEFAULT_CANDIDATE_ID).alias("candidate_id"),
        "proxy_used",
    ).distinct()


def application_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new attempts to the application log; quarantine those with an invalid page title."""
    out_path = output_folder(spark, out_dir)
    attempts = read_table(spark, data_dir, "apply_attempts")
    has_valid_title = null_to_empty("page_title").contains(TITLE_SEPARATOR)
    applications = AppendTable(out_path / "applications")
    quarantine = AppendTable(out_path / "quarantined_attempts")
    report(
        out_path,
        "application_log",
        appended=applications.append_new(
            build_application_log(attempts.filter(has_valid_title)), "attempt_id"
        ),
        quarantined=quarantine.append_new(
            attempts.filter(~has_valid_title).distinct(), "attempt_id"
        ),
    )
    return applications.read()


def summarize_attempts_per_run(attempts: DataFrame) -> DataFrame:
    """Return each run's candidate, first and last attempt times, outcome counts and last proxy."""
    sort_key = struct(*ATTEMPT_ORDER)
    outcomes = attempts.select(
        "run_id", *ATTEMPT_ORDER, "candidate_id", "succeeded", "proxy_used"
    )
    by_run = outcomes.distinct().groupBy("run_id")
    return by_run.agg(
        min_by(or_default("candidate_id", DEFAULT_CANDIDATE_ID), sort_key).alias(
            "candidate_id"
        ),
        F.min("attempted_at").alias("started_at"),
        F.max("attempted_at").alias("completed_at"),
        count_if("succeeded").alias("applications_submitted"),
        count_if(~col("succeeded")).alias("applications_failed"),
        RunningLast("proxy_used").aggregate(ATTEMPT_ORDER).alias("proxy_used"),
    )


def run_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each run's submitted and failed application counts."""
    table = SnapshotTable(output_folder(spark, out_dir) / "run_applications")
    totals = summarize_attempts_per_run(read_table(spark, data_dir, "apply_attempts"))
    return table.merge(totals, ["run_id"]).stored


def count_attempts_since(attempts: DataFrame, start: datetime) -> DataFrame:
    """Count attempts and successes per job strictly after ``start``."""
    recent = attempts.filter(col("attempted_at") > timestamp_literal(start)).filter(
        "job_id IS NOT NULL"
    )
    by_job = (
        recent.select("job_id", *ATTEMPT_ORDER, "succeeded")
        .distinct()
        .groupBy("job_id")
    )
    return by_job.agg(
        count("*").alias("attempts"),
        count_if("succeeded").alias("successes"),
        F.max("attempted_at").alias("last_attempt"),
    )


def recent_applied_ids(
    spark: SparkSession,
    data_dir: str,
    now: datetime = FEEDS_AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return jobs attempted in the last ``days`` days, which shouldn't be applied to again."""
    return count_attempts_since(
        read_table(spark, data_dir, "apply_attempts"), now - timedelta(days=days)
    )


def evaluate_rate_limits(
    attempts: DataFrame, cap: int, cooldown: timedelta
) -> DataFrame:
    """Check successful attempts against the rate limits; rejected ones don't reset the cooldown."""
    successes = attempts.filter("succeeded").select("run_id", *ATTEMPT_ORDER)
    sort_key = struct(*ATTEMPT_ORDER)
    allowed = throttle_per_key(
        successes, "run_id", ATTEMPT_ORDER, "attempted_at", cooldown, cap
    )
    # The collected list is bounded at `cap` entries per run.
    allowed_per_run = allowed.groupBy("run_id").agg(
        collect_list(sort_key).alias("allowed")
    )
    running_count = or_default(
        array_size(F.filter("allowed", lambda allowed_key: allowed_key <= sort_key)), 0
    )
    decision = (
        when(array_contains("allowed", sort_key), "allowed")
        .when(running_count >= cap, "over_cap")
        .otherwise("cooling_down")
    )
    return lookup_join(successes.distinct(), allowed_per_run, ["run_id"]).select(
        "attempt_id",
        "run_id",
        decision.alias("decision"),
        running_count.alias("allowed_so_far"),
    )


def cooldown_cap(
    spark: SparkSession,
    data_dir: str,
    cap: int = MAX_APPLICATIONS,
    seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Check successful applications against the per-run cap and cooldown."""
    attempts = read_table(spark, data_dir, "apply_attempts")
    return evaluate_rate_limits(attempts, cap, timedelta(seconds=seconds))


def _extract_questions(attempts: DataFrame) -> DataFrame:
    """Return one row per attempt and question, with its form ``fields`` and the last answer."""
    fields = attempts.select(
        *ATTEMPT_ORDER, posexplode("answers").alias("pos", "field")
    )
    return (
        fields.filter(col("field.question").isNotNull())
        .groupBy("field.question", *ATTEMPT_ORDER)
        .agg(collect_set(struct("pos", "field.answer")).alias("fields"))
        .withColumn("answer", array_max("fields")["answer"])
    )


def get_latest_answers(attempts: DataFrame) -> DataFrame:
    """Return the latest answer and the total answer count for each question."""
    questions = _extract_questions(attempts).withColumn("fields", size("fields"))
    latest = last_per_group(
        questions, ["question"], ATTEMPT_ORDER, saves=F.sum("fields")
    )
    saved_at = col("attempted_at").alias("saved_at")
    return latest.select("question", "answer", "attempt_id", saved_at, "saves")


def answer_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest answer to each form question into the answer store."""
    store = SnapshotTable(output_folder(spark, out_dir) / "answers")
    latest = get_latest_answers(read_table(spark, data_dir, "apply_attempts"))
    return store.merge(latest, ["question"]).stored


def get_answers_as_of_attempt(attempts: DataFrame) -> DataFrame:
    """Return each form field with the latest answer to its question from earlier attempts."""
    previous_answer = RunningLast(struct("answer"))
    questions = with_running_aggregates(
        _extract_questions(attempts),
        ["question"],
        ATTEMPT_ORDER,
        stored=previous_answer,
    )
    has_stored_answer = col("stored").isNotNull()
    return questions.withColumn("field", explode("fields")).select(
        "attempt_id",
        "field.pos",
        "question",
        has_stored_answer.alias("found"),
        col("stored.answer").alias("stored_answer"),
        (
            has_stored_answer & col("stored.answer").eqNullSafe(col("field.answer"))
        ).alias("unchanged"),
    )


def answer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored answer to each form question as of the time of the attempt."""
    return get_answers_as_of_attempt(read_table(spark, data_dir, "apply_attempts"))


def attribute_attempts(attempts: DataFrame, cards: DataFrame) -> DataFrame:
    """Summarize the candidate's sightings of the job as of each attempt.

    Attempts and sightings are unioned into one timeline per candidate and job, which avoids a
    many-to-many join.
    """
    keys = ["candidate_id", "job_id"]
    card_events = get_identified_cards(cards).select(
        *keys, col("seen_at").alias("time"), "card_id", "keyword"
    )
    card_events = lookup_join(
        card_events, attempts.select(*keys).distinct(), keys, "left_semi"
    )
    attempt_events = attempts.select(
        *keys, col("attempted_at").alias("time"), "attempt_id"
    )
    is_card = col("card_id").isNotNull()
    # On timestamp ties, cards sort first because their attempt_id is null.
    timeline = with_running_aggregates(
        card_events.unionByName(attempt_events, allowMissingColumns=True).distinct(),
        keys,
        ["time", "attempt_id", "card_id"],
        sightings=running_count_if(is_card),
        first_seen=RunningMin(when(is_card, col("time"))),
        last_card=RunningLast(when(is_card, struct("card_id", "keyword"))),
    )
    wait_seconds = whole_seconds_between("first_seen", "time").alias("wait_seconds")
    return timeline.filter(~is_card).select(
        "attempt_id", "sightings", "last_card.*", wait_seconds
    )


def time_to_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each attempt to the latest prior sighting, and measure the time since the first."""
    return attribute_attempts(
        *read_tables(spark, data_dir, "apply_attempts", "job_cards")
    )
