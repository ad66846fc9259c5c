"""Selector rule registry: sync the rules, measure their coverage and extract page content."""

from functools import reduce
from itertools import groupby, islice, product
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from jobsieve.folders import Folder
from jobsieve.functions.css import UnsupportedRuleError
from jobsieve.functions.locators import extract_texts, to_xpath
from jobsieve.functions.text import find_first, empty_to_null
from jobsieve.operators.groups import last_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.running import number_rows
from jobsieve.plans.pages import get_pages_with_html, read_pages
from jobsieve.reporting import log, report
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_table
from jobsieve.sources.pages import store_parsed, with_class_names, with_xml
from jobsieve.workspace import materialize_with_count, create_empty_df, output_folder

RELEASE_ORDER = ["released_at", "rule_id"]

# Rules compile to column expressions, so cap how many go into a single query plan.
RULES_PER_PASS = 100

RULE_OUTCOME_SCHEMA = "struct<name: string, matched_by: string, found: array<string>>"
MATCHES_SCHEMA = (
    "page_id bigint, name string, matched_by string, match_no int, text string"
)


def _filter_storable_rules(registry: DataFrame) -> DataFrame:
    return registry.filter(col("shape").isin("pair", "single"))


def get_current_rules(registry: DataFrame) -> DataFrame:
    """Return the latest version of each rule. Rules missing from later releases are retained."""
    return last_per_group(
        _filter_storable_rules(registry), ["name"], RELEASE_ORDER
    ).select(
        "name",
        "strategy",
        "primary_value",
        when(col("shape") == "pair", col("fallback_value")).alias("fallback_value"),
        col("released_at").alias("last_synced"),
    )


def selector_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the registry's current rules into the rule table and count the rules per release."""
    output_dir = output_folder(spark, out_dir)
    registry = read_table(spark, data_dir, "selector_rules")
    merge_result = SnapshotTable(output_dir / "selectors").merge(
        get_current_rules(registry), ["name"]
    )
    releases = _filter_storable_rules(registry).groupBy("released_at")
    releases = releases.agg(count_distinct("name").alias("rules"))
    SnapshotTable(output_dir / "rules_per_release").write(releases)
    report(output_dir, "selector_sync", **merge_result.counts)
    numbered = number_rows(merge_result.stored, ["name"], "name_order")
    return numbered.withColumn("name_order", (col("name_order") + 1).cast("int"))


def compute_class_rule_coverage(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the pages each class-name rule matches by primary value, by fallback or not at all."""
    rules = rules.filter(col("strategy") == "class name")
    # Append an empty class name to every rule and page as a sentinel, so one join counts misses too.
    choices = array(
        empty_to_null("primary_value"), empty_to_null("fallback_value"), lit("")
    )
    rule_classes = rules.select(
        "name", posexplode(choices).alias("choice", "class_name")
    )
    page_classes = with_class_names(get_pages_with_html(pages)).select(
        "page_id", explode(array_append("classes", "")).alias("class_name")
    )
    count_cols = ["primary_pages", "fallback_pages", "missed_pages"]
    counts = (
        lookup_join(page_classes, rule_classes, ["class_name"], "inner")
        .groupBy("name", "page_id")
        .agg(F.min("choice").alias("choice"))
        .groupBy("name")
        .agg(
            *(
                count_if(col("choice") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
    )
    rule_metadata = rules.select(
        "name",
        coalesce("primary_value", "fallback_value").alias("locator"),
        col("fallback_value").isNotNull().alias("has_fallback"),
    )
    return rule_metadata.join(store_parsed(counts), "name", "left").fillna(0)


def _read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_rules(read_table(spark, data_dir, "selector_rules"))


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the primary, fallback and missed page counts for each class-name rule."""
    return compute_class_rule_coverage(
        _read_rules(spark, data_dir), read_pages(spark, data_dir)
    )


class Locator(NamedTuple):
    """A rule's 'primary' or 'fallback' value, with a ``reason`` if it is invalid."""

    rule: str
    choice: str
    strategy: str
    value: str
    reason: str | None = None


def read_locators(
    spark: SparkSession, rules: list[Row]
) -> tuple[list[Locator], list[Locator]]:
    """Return the rules' valid locators (each primary before its fallback) and invalid locators."""
    xpaths, invalid_locators = {}, []
    for rule, choice in product(rules, ("primary", "fallback")):
        if value := rule[f"{choice}_value"]:
            locator = Locator(rule.name, choice, rule.strategy, value)
            try:
                xpaths[locator] = to_xpath(rule.strategy, value)
            except UnsupportedRuleError as error:
                invalid_locators.append(locator._replace(reason=str(error)))
    for locator in _find_invalid_locators(spark, [*xpaths.items()]):
        invalid_locators.append(
            locator._replace(reason=f"{xpaths.pop(locator)!r} isn't valid XPath")
        )
    return [*xpaths], invalid_locators


def _find_invalid_locators(
    spark: SparkSession, xpaths: list[tuple[Locator, str]]
) -> list[Locator]:
    """Evaluate all XPaths on an empty page, bisecting on failure to isolate invalid locators."""
    empty_page = spark.range(1, numPartitions=1).select(lit("<html/>").alias("xml"))
    try:
        empty_page.select(
            *(F.xpath("xml", lit(f"({xpath})/@id")) for _, xpath in xpaths)
        ).first()
    except (PySparkException, Py4JJavaError) as error:
        if "XPath" not in str(error):
            raise
        if len(xpaths) == 1:
            return [xpaths[0][0]]
        halves = xpaths[: len(xpaths) // 2], xpaths[len(xpaths) // 2 :]
        return [
            locator
            for half in halves
            for locator in _find_invalid_locators(spark, half)
        ]
    return []


def store_invalid_locators(folder: Folder, invalid_locators: list[Locator]) -> None:
    """Log invalid locators and write them to a table for the registry's maintainers."""
    for locator in invalid_locators:
        log.warning("rule %s: %s", locator.rule, locator.reason)
    schema = pa.schema((name, pa.string()) for name in Locator._fields)
    table = pa.Table.from_pylist(
        [locator._asdict() for locator in invalid_locators], schema
    )
    SnapshotTable(folder).write(folder.spark.createDataFrame(table))


def _evaluate_locator(locator: Locator) -> Column:
    """Return a struct of the locator's matches on a page, or null if there are none."""
    outcome = struct(
        lit(locator.rule).alias("name"),
        lit(locator.choice).alias("matched_by"),
        extract_texts(locator.strategy, locator.value).alias("found"),
    )
    return find_first(array(outcome), lambda x: size(x["found"]) > 0)


def _extract_matches(parsed_pages: DataFrame, locators: list[Locator]) -> DataFrame:
    by_rule = groupby(locators, key=lambda locator: locator.rule)
    outcomes = [
        coalesce(*map(_evaluate_locator, rule_locators)) for _, rule_locators in by_rule
    ]
    outcomes = array(*outcomes).cast(f"array<{RULE_OUTCOME_SCHEMA}>")
    matches = parsed_pages.select("page_id", inline_outer(outcomes))
    texts = posexplode("found").alias("match_no", "text")
    return matches.select("page_id", "name", "matched_by", texts).distinct()


def extract_by_rules(
    rules: DataFrame, pages: DataFrame
) -> tuple[DataFrame, list[Locator]]:
    """Return each page's matches (`MATCHES_SCHEMA`) in document order, and the invalid locators.

    A rule's fallback is evaluated only on pages where its primary value has no matches. Large rule
    sets need several passes, in which case the pages are parsed once and materialized.
    """
    spark = rules.sparkSession
    rules, rule_count = materialize_with_count(rules)
    maybe_materialize = store_parsed if rule_count > RULES_PER_PASS else lambda df: df
    parsed_pages = maybe_materialize(with_xml(get_pages_with_html(pages)))
    rule_iter = rules.toLocalIterator()
    batch_results = [create_empty_df(spark, MATCHES_SCHEMA)]
    invalid_locators = []
    while batch := list(islice(rule_iter, RULES_PER_PASS)):
        locators, invalid_in_batch = read_locators(spark, batch)
        batch_results.append(store_parsed(_extract_matches(parsed_pages, locators)))
        invalid_locators += invalid_in_batch
    return reduce(DataFrame.union, batch_results), invalid_locators


def selector_driven_extraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-extract text from all stored pages using the registry's class, id, CSS and XPath rules.

    Invalid locators produce no matches and are written to ``unreadable_rules`` with the reason.
    """
    matches, invalid_locators = extract_by_rules(
        _read_rules(spark, data_dir), read_pages(spark, data_dir)
    )
    store_invalid_locators(
        output_folder(spark, out_dir) / "unreadable_rules", invalid_locators
    )
    return matches
