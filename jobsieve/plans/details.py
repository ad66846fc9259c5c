"""Extract apply links from landed detail pages using the registry's selector rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    try_element_at,
    when,
)

from jobsieve.functions.cards import (
    classify_apply_method,
    apply_url,
    get_capture_failure_reason,
)
from jobsieve.functions.locators import extract_node_spans
from jobsieve.functions.text import find_first
from jobsieve.functions.urls import classify_apply_url
from jobsieve.operators.columns import with_computed_columns
from jobsieve.operators.groups import last_per_group
from jobsieve.plans.selectors import (
    RELEASE_ORDER,
    Locator,
    read_locators,
    store_invalid_locators,
)
from jobsieve.session import run_concurrently
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_for_parsing, read_table
from jobsieve.sources.pages import store_parsed, with_xml
from jobsieve.workspace import output_folder

PANE_RULE = "detail_pane"
BUTTON_RULE = "apply_link"


def with_apply_links(pages: DataFrame, locators: list[Locator]) -> DataFrame:
    """Add the apply method (``how``), ``matched_by``, ``apply_url`` and ``job_url_type``.

    Uses the first apply button inside the page's first detail pane. The whole page is searched
    only if it has no pane, since buttons outside a pane belong to other postings.
    """
    pane = col("pane")

    def find_first_button(locator: Locator) -> Column:
        span = find_first(
            extract_node_spans(locator.strategy, locator.value),
            lambda span: pane.isNull()
            | span[0].between(pane[0] + 1, pane[0] + pane[1]),
        )
        button = struct(span[0].alias("first"), lit(locator.choice).alias("matched_by"))
        return find_first(array(button), lambda match: match["first"].isNotNull())

    panes = [
        get(extract_node_spans(loc.strategy, loc.value), 0)
        for loc in locators
        if loc.rule == PANE_RULE
    ]
    buttons = [find_first_button(loc) for loc in locators if loc.rule == BUTTON_RULE]
    null_button = lit(None).cast("struct<first: int, matched_by: string>")
    # Easy-apply postings have no external apply link, so skip parsing their pages.
    is_easy_apply = col("is_easy_apply").eqNullSafe(True)
    parsed = with_xml(
        pages.withColumns(
            {"source": pages.html, "html": when(~is_easy_apply, pages.html)}
        )
    )
    parsed = with_computed_columns(
        parsed, pane=coalesce(*panes, lit(None).cast("array<int>"))
    )
    parsed = with_computed_columns(parsed, button=coalesce(*buttons, null_button))

    href = try_element_at("hrefs", col("button.first") - 1).alias("href")
    button = when(col("button").isNotNull(), struct(href, "opened_url"))
    enriched = parsed.withColumn("apply_button", button).withColumn(
        "how", classify_apply_method(is_easy_apply)
    )
    enriched = enriched.withColumn(
        "apply_url", apply_url(col("how"), col("apply_button"))
    )
    return enriched.withColumnRenamed("source", "html").select(
        *pages.columns,
        "how",
        "button.matched_by",
        "apply_url",
        classify_apply_url("apply_url", is_easy_apply).alias("job_url_type"),
    )


def detail_apply_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each detail page's decoded and classified apply link, using the latest selector rules.

    Pages with a failed link capture are dead-lettered with their HTML so the rules can be fixed.
    """
    out_path = output_folder(spark, out_dir)
    registry = read_table(spark, data_dir, "selector_rules")
    rules = registry.filter(col("name").isin(PANE_RULE, BUTTON_RULE))
    latest_rules = last_per_group(rules, ["name"], RELEASE_ORDER).take(2)
    locators, invalid_locators = read_locators(spark, latest_rules)
    parsed = with_apply_links(
        read_for_parsing(spark, data_dir, "detail_pages"), locators
    )
    reason = get_capture_failure_reason(col("how"))
    failure_html = when(reason.isNotNull(), col("html"))
    parsed = store_parsed(
        parsed.withColumns({"reason": reason, "html": failure_html}).distinct()
    )

    links = parsed.select(
        "detail_id", "job_id", "how", "matched_by", "apply_url", "job_url_type"
    )
    dead_letters = parsed.select(
        "detail_id", "run_id", "job_id", "fetched_at", "html", "reason"
    )
    dead_letters = dead_letters.dropna(subset="reason")
    stored_links, *_ = run_concurrently(
        spark,
        lambda: SnapshotTable(out_path / "apply_links").write(links),
        lambda: SnapshotTable(out_path / "dead_letter_details", ["reason"]).write(
            dead_letters
        ),
        lambda: store_invalid_locators(
            out_path / "unreadable_detail_rules", invalid_locators
        ),
    )
    return stored_links
