"""Parse landed result pages: job cards, filter forms, URL filter ids and scroll metrics."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    nullifzero,
    posexplode,
    replace,
    size,
    struct,
    transform,
    when,
)

from jobsieve.functions.text import get_first_line, find_first, strip
from jobsieve.functions.urls import (
    JOB_TYPE_FILTER_PARAMETER,
    TITLE_FILTER_PARAMETER,
    build_posting_url,
    extract_query_parameter,
)
from jobsieve.functions.words import WORD_BOUNDARY, mark_boundaries, prepare_phrases
from jobsieve.operators.columns import with_computed_columns
from jobsieve.operators.groups import first_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.running import RunningLast, with_running_aggregates
from jobsieve.plans.cards import get_identified_cards, with_fields
from jobsieve.plans.configuration import read_entries
from jobsieve.plans.history import read_history
from jobsieve.reporting import report
from jobsieve.settings import CARDS_PER_PAGE
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_for_parsing, read_table
from jobsieve.sources.markup import NO_RESULTS_TEXT
from jobsieve.sources.pages import store_parsed, with_cards, with_form_labels
from jobsieve.workspace import observe_metrics, output_folder

FETCH_ORDER = ["fetched_at", "page_id"]

# Maps each filter id column to its query parameter in the page URL.
FILTER_IDS = {
    "title_ids": TITLE_FILTER_PARAMETER,
    "job_type_ids": JOB_TYPE_FILTER_PARAMETER,
}

# Thresholds at which a collector stops scrolling: consecutive repeats of the list height,
# consecutive repeats of the visible card count, and total steps.
STUCK_REPEATS = 5
STABLE_REPEATS = 2
MAX_SCROLL_STEPS = 20

# The title filter "ai" must not match a file extension or domain suffix (".ai").
DOT_GUARDED_NEEDLE = f"{WORD_BOUNDARY}ai{WORD_BOUNDARY}"


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed result pages for HTML parsing."""
    return read_for_parsing(spark, data_dir, "result_pages")


def get_pages_with_html(pages: DataFrame, *columns: str) -> DataFrame:
    """Select ``page_id``, ``columns`` and ``html`` from pages with non-null HTML."""
    return pages.select("page_id", *columns, "html").filter("html IS NOT NULL")


def _explode_cards(parsed: DataFrame) -> DataFrame:
    page_columns = parsed.drop("title", "cards").columns
    cards = parsed.select(*page_columns, posexplode("cards").alias("pos", "card"))
    return cards.select(*page_columns, "pos", "card.*")


def page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's id attribute, links, text, company and location from the landed HTML."""
    cards = _explode_cards(with_cards(get_pages_with_html(read_pages(spark, data_dir))))
    return store_parsed(cards.withColumn("hrefs", array_join("hrefs", "\n"))).distinct()


def classify_pages(pages: DataFrame) -> DataFrame:
    """Return the ``outcome``, number of ``cards`` and ``title`` of each distinct page."""
    has_no_results_text = col("html").contains(NO_RESULTS_TEXT).alias("says_none")
    parsed = with_cards(pages.select("page_id", has_no_results_text, "html"))
    card_count = coalesce(array_size("cards"), lit(0))
    outcome = (
        when(col("cards").isNull(), "not_kept")
        .when(col("says_none"), "no_results")
        .when(card_count == 0, "no_cards")
        .otherwise("cards")
    )
    classified = parsed.select(
        "page_id", outcome.alias("outcome"), card_count.alias("cards"), "title"
    )
    return store_parsed(classified).distinct()


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page load as having cards, a no-results message, no cards or no stored HTML."""
    return classify_pages(read_pages(spark, data_dir))


def find_new_postings(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Return the earliest parsed card of each job that is not in the history."""
    text_columns = ["card_text", "company_text", "location_text"]
    order = [*FETCH_ORDER, "pos"]
    identified_cards = get_identified_cards(cards).select(
        "job_id", *order, *text_columns
    )
    first_per_page = first_per_group(identified_cards, ["job_id", "page_id"], ["pos"])
    first_per_job = first_per_group(
        first_per_page, ["job_id"], order, pages=F.count("*")
    )
    new_cards = first_per_job.join(
        history.select("job_id").distinct(), "job_id", "left_anti"
    )
    return with_fields(new_cards.withColumn("search_location", lit(""))).select(
        "job_id",
        build_posting_url("job_id").alias("url"),
        "title",
        "company",
        "location",
        "is_easy_apply",
        "page_id",
        "fetched_at",
        "pages",
    )


def pages_to_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the postings in the landed HTML that are not yet in the history.

    Reports the number of pages without cards, which is the first sign of a layout change.
    """
    out = output_folder(spark, out_dir)
    history = read_history(out, data_dir)
    parsed, counts = observe_metrics(
        with_cards(
            get_pages_with_html(read_pages(spark, data_dir), "fetched_at")
        ).distinct(),
        kept_pages=F.count("*"),
        pages_without_cards=count_if(size("cards") == 0),
    )
    postings = find_new_postings(_explode_cards(store_parsed(parsed)), history)
    stored = SnapshotTable(out / "postings").write(postings)
    report(out, "pages_to_postings", **counts.get)
    return stored


def _extract_filter_ids(pages: DataFrame) -> DataFrame:
    ids = (
        extract_query_parameter("url", name).alias(column)
        for column, name in FILTER_IDS.items()
    )
    return pages.select("page_id", "run_id", "keyword", "fetched_at", *ids)


def with_filter_ids(pages: DataFrame) -> DataFrame:
    """Return each distinct page with its URL's filter ids and those cached from earlier pages."""
    cached = {f"cached_{column}": RunningLast(column) for column in FILTER_IDS}
    return with_running_aggregates(
        _extract_filter_ids(pages).distinct(),
        ["run_id", "keyword"],
        FETCH_ORDER,
        **cached,
    )


def get_latest_filter_ids(pages: DataFrame) -> DataFrame:
    """Return the filter ids cached after the last page of each run and keyword."""
    latest = (
        RunningLast(column).aggregate(FETCH_ORDER).alias(column)
        for column in FILTER_IDS
    )
    return _extract_filter_ids(pages).groupBy("run_id", "keyword").agg(*latest)


def filter_id_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill filter ids from page URLs to later pages of the same run and keyword."""
    pages = with_filter_ids(read_table(spark, data_dir, "result_pages"))
    return pages.drop("run_id", "keyword", "fetched_at")


def find_matching_labels(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the filter form labels that match one of the candidate's filters for their section."""

    def prepare_filters(column: str) -> Column:
        return prepare_phrases(array_remove(transform(column, strip), "")).alias(column)

    is_title = col("section") == "title"

    def matches_label(phrase: Column) -> Column:
        needs_dot_guard = is_title & (phrase["needle"] == DOT_GUARDED_NEEDLE)
        without_suffix = replace(col("marked"), lit(f".{DOT_GUARDED_NEEDLE}"), lit("."))
        return (
            when(needs_dot_guard, without_suffix)
            .otherwise(col("marked"))
            .contains(phrase["needle"])
        )

    labels = (
        with_form_labels(get_pages_with_html(pages, "candidate_id"))
        .select("page_id", "candidate_id", inline("labels"))
        .withColumn("label", get_first_line("text"))
    )
    filters = entries.select(
        "candidate_id",
        prepare_filters("title_filters"),
        prepare_filters("job_type_filters"),
    )
    section_filters = when(is_title, col("title_filters")).otherwise(
        col("job_type_filters")
    )
    joined = lookup_join(labels, filters, ["candidate_id"], "inner")
    joined = with_computed_columns(joined, marked=mark_boundaries("label"))
    joined = with_computed_columns(
        joined, matched_filter=find_first(section_filters, matches_label)["phrase"]
    )
    label_matches = joined.select(
        "page_id", "section", "label_no", "label", "matched_filter"
    )
    return store_parsed(label_matches.dropna()).distinct()


def filter_label_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkboxes in each page's filter form that match the candidate's filters."""
    return find_matching_labels(
        read_pages(spark, data_dir), read_entries(spark, data_dir)
    )


def _is_plateau(readings: str, index: Column, repeats: int) -> Column:
    """Check if the reading at ``index`` equals the previous ``repeats``, counting an initial 0."""
    equality_checks = (
        get(readings, index) == coalesce(get(readings, index - lag), lit(0))
        for lag in range(1, repeats + 1)
    )
    return reduce(and_, equality_checks, index + 1 >= repeats)


def detect_scroll_plateaus(pages: DataFrame) -> DataFrame:
    """Find the steps at which each page's scroll height plateaued and card loading stopped."""

    def is_height_plateau(_: Column, index: Column) -> Column:
        return _is_plateau("heights", index, STUCK_REPEATS)

    def evaluate_stop(count: Column, index: Column) -> Column:
        reason = (
            when(_is_plateau("counts", index, STABLE_REPEATS), "stable")
            .when(count >= CARDS_PER_PAGE, "full")
            .when(index + 1 == MAX_SCROLL_STEPS, "max_steps")
        )
        step = (index + 1).alias("stop_step")
        return struct(step, reason.alias("stop_reason"), count.alias("cards_at_stop"))

    readings = pages.select(
        "page_id",
        array_compact("scroll_heights").alias("heights"),
        array_compact("card_counts").alias("counts"),
    )
    stuck_step = nullifzero(
        array_position(transform("heights", is_height_plateau), True)
    ).cast("int")
    first_stop = find_first(
        transform("counts", evaluate_stop), lambda s: s["stop_reason"].isNotNull()
    )
    plateaus = readings.select(
        "page_id", stuck_step.alias("stuck_step"), first_stop.alias("stop")
    )
    return plateaus.select("page_id", "stuck_step", "stop.*").distinct()


def scroll_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scroll step at which each page stopped loading new content."""
    return detect_scroll_plateaus(read_table(spark, data_dir, "result_pages"))
