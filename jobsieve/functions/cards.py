"""Field extraction for search result cards. Expressions reference ``job_cards`` columns by name."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullif,
    split,
    transform,
    when,
)

from jobsieve.functions.places import extract_postal_code
from jobsieve.functions.text import (
    regexp_extract_or_null,
    contains_any,
    get_first_line,
    is_digits,
    normalise,
    or_default,
    null_to_empty,
    strip,
)
from jobsieve.functions.urls import EASY_APPLY, unwrap_board_redirect, build_posting_url
from jobsieve.settings import NOISE_LABELS

UNKNOWN = "Unknown"

# Patterns for extracting a job id from a URL, in priority order.
JOB_ID_URL_PATTERNS = {
    "view": r"/view/([0-9]+)",
    "parameter": r"currentJobId=([0-9]+)",
    "suffix": r"\A[^?]*-([0-9]+)(?:\?|\z)",
}

# A third line containing one of these is a posting age or button label, not a location.
NON_LOCATION_MARKERS = ("ago", "Apply")


def _select_by_job_id_source(
    attribute_result: Column, url_extractor: Callable[[Column, str], Column]
) -> Column:
    """Return ``attribute_result`` for a numeric ``attr_id``, else the first non-null URL result.

    ``url_extractor`` is applied to the URLs in order, with each key of `JOB_ID_URL_PATTERNS`.
    """

    def coalesce_matches(acc: Column, href: Column) -> Column:
        return coalesce(
            acc, *(url_extractor(href, source) for source in JOB_ID_URL_PATTERNS)
        )

    url_result = aggregate("hrefs", lit(None).cast("string"), coalesce_matches)
    return when(is_digits("attr_id"), attribute_result).otherwise(url_result)


def job_id() -> Column:
    """Return the card's id attribute if numeric, else the first id in its URLs, else null."""
    return _select_by_job_id_source(
        col("attr_id"),
        lambda href, source: regexp_extract_or_null(href, JOB_ID_URL_PATTERNS[source]),
    )


def found_by() -> Column:
    """Return the source of `job_id`: 'attribute' or a key of `JOB_ID_URL_PATTERNS`."""
    return _select_by_job_id_source(
        lit("attribute"),
        lambda href, source: when(href.rlike(JOB_ID_URL_PATTERNS[source]), source),
    )


def is_easy_apply() -> Column:
    """Return whether the job accepts applications directly on the job board."""
    return null_to_empty("card_text").contains(EASY_APPLY)


def extract_content_lines() -> Column:
    """Return trimmed lines without badges or posting ages: usually title, company and location."""
    noise_labels = NOISE_LABELS.items()
    lines = F.filter(
        split(null_to_empty("card_text"), "\n"),
        lambda line: ~contains_any(line, noise_labels),
    )
    return array_remove(transform(lines, strip), "")


def title(lines: Column) -> Column:
    """Return the first line from `extract_content_lines`, lowercased."""
    return lower(or_default(get(lines, 0), UNKNOWN))


def company(lines: Column) -> Column:
    """Return the company element's text, even if empty, falling back to the second line."""
    element_text = nullif(get_first_line("company_text"), lit(UNKNOWN))
    return lower(coalesce(element_text, get(lines, 1), lit(UNKNOWN)))


def location(lines: Column) -> Column:
    """Return the location text; if unknown or equal to the search location, try the third line."""
    search_location = col("search_location")
    card_location = coalesce(get_first_line("location_text"), search_location)
    third_line = get(lines, 2)
    use_third_line = card_location.isin(search_location, UNKNOWN) & ~contains_any(
        third_line, NON_LOCATION_MARKERS
    )
    return normalise(when(use_third_line, third_line).otherwise(card_location))


def zipcode() -> Column:
    """Return the search location's postal code, falling back to the lowercased location."""
    return coalesce(extract_postal_code("search_location"), lower("search_location"))


def classify_apply_method(easy_apply: Column | None = None) -> Column:
    """Classify how the apply URL was captured: easy, no_button, href, opened or click_failed.

    If ``easy_apply`` is omitted, it is inferred from the card text.
    """
    return (
        when(is_easy_apply() if easy_apply is None else easy_apply, "easy")
        .when(col("apply_button").isNull(), "no_button")
        .when(col("apply_button.href") != "", "href")
        .when(col("apply_button.opened_url").startswith("http"), "opened")
        .otherwise("click_failed")
    )


def apply_url(method: Column, button: Column) -> Column:
    """Return the external URL captured per `classify_apply_method`, or else the posting URL."""
    return (
        when(method == "href", unwrap_board_redirect(button["href"]))
        .when(method == "opened", button["opened_url"])
        .otherwise(build_posting_url("job_id"))
    )


def get_capture_failure_reason(method: Column) -> Column:
    """Return the reason an expected apply URL was not captured, or null if nothing failed."""
    return when(method == "no_button", "no_apply").when(
        method == "click_failed", "click_failed"
    )
