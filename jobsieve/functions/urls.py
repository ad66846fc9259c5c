"""Expressions for parsing, decoding, classifying and building URLs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)

from jobsieve.functions.text import (
    ColumnOrName,
    as_column,
    regexp_extract_or_null,
    is_digits,
    empty_to_null,
    null_to_empty,
)
from jobsieve.settings import ATS_DOMAINS, BOARD_DOMAIN

EASY_APPLY = "Easy Apply"
ATS = "ATS"

# The job board's query parameter names for the title and job type filters.
TITLE_FILTER_PARAMETER = "f_T"
JOB_TYPE_FILTER_PARAMETER = "f_JT"


def build_posting_url(job_id: ColumnOrName) -> Column:
    """Build the canonical URL of a posting on the job board."""
    return concat(lit(f"https://www.{BOARD_DOMAIN.text()}/jobs/view/"), job_id)


def _form_decode(text: Column) -> Column:
    """Replace '+' with a space and decode percent-escapes, leaving malformed ones unchanged."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM would emit one U+FFFD for a whole encoded surrogate rather than one per byte.
    return url_decode(regexp_replace(escaped, "%[Ee][Dd](?=%[ABab][0-9A-Fa-f])", "%FF"))


def percent_decode(text: Column) -> Column:
    """Percent-decode once as UTF-8. Malformed escapes are kept; invalid bytes become U+FFFD."""
    return _form_decode(replace(text, lit("+"), lit("%2B")))


def extract_redirect_target(url: ColumnOrName) -> Column:
    """Return the first non-empty ``url`` query parameter, decoded once, or null."""
    return _form_decode(
        regexp_extract_or_null(url, r"\A[^?#]*+\?(?:[^#]*?&)??url=([^&#]++)")
    )


def unwrap_board_redirect(url: Column) -> Column:
    """Decode the double-encoded target of a job board redirect; return other URLs unchanged."""
    is_redirect = url.contains(f"{BOARD_DOMAIN.text()}/redir/redirect")
    return coalesce(
        when(is_redirect, percent_decode(extract_redirect_target(url))), url
    )


def unwrap_nested_redirects(url: ColumnOrName) -> Column:
    """Unwrap nested ``url`` parameters to any depth into a struct of ``final_url`` and ``hops``."""

    def build_state(current_url: Column, hops: Column) -> Column:
        next_url = extract_redirect_target(current_url)
        return struct(
            current_url.alias("final_url"), hops.alias("hops"), next_url.alias("onward")
        )

    def follow_redirect(state: Column, _: Column) -> Column:
        next_state = build_state(state["onward"], state["hops"] + 1)
        return when(state["onward"].isNull(), state).otherwise(next_state)

    # Upper bound on hops: each consumes a '=', and decoding can only produce one from a '%'.
    iterations = array_repeat(lit(0), regexp_count(url, lit("[=%]")))
    initial_state = build_state(as_column(url), lit(0))
    return aggregate(
        iterations,
        initial_state,
        follow_redirect,
        lambda state: state.dropFields("onward"),
    )


def extract_query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the first non-empty value of a query parameter without decoding it, or null."""
    return regexp_extract_or_null(url, rf"[?&]\Q{name}\E=([^&]+)")


def authority(url: ColumnOrName) -> Column:
    """Return the lowercased URL authority (user, host and port), or an empty string if absent."""
    pattern = r"\A[ \t]*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
    return lower(regexp_extract(null_to_empty(url), pattern, 1))


def classify_apply_url(apply_url: ColumnOrName, is_easy_apply: ColumnOrName) -> Column:
    """Classify the URL as Easy Apply, applicant tracking system, board login or company site."""
    url_authority = authority(apply_url)
    ats_pattern = "|".join(map(re.escape, ATS_DOMAINS.items())) or "(?!)"
    return (
        when(as_column(is_easy_apply), EASY_APPLY)
        .when(null_to_empty(apply_url) == "", "Unknown")
        .when(url_authority.rlike(ats_pattern), ATS)
        .when(url_authority.contains(BOARD_DOMAIN.text()), "Board Login Required")
        .otherwise("Company Website")
    )


def resolve_apply_url(apply_url: ColumnOrName, board_url: ColumnOrName) -> Column:
    """Return the apply URL, falling back to ``board_url`` if it is empty or a job board posting."""
    url = null_to_empty(apply_url)
    is_external = (url != "") & ~url.contains(f"{BOARD_DOMAIN.text()}/jobs/view")
    return when(is_external, url).otherwise(null_to_empty(board_url))


def build_search_url(
    keyword: Column,
    location: Column,
    timespan: Column,
    distance: Column,
    *,
    start: Column | int = 0,
    experience_levels: Column | list[int] | None = None,
    title_ids: Column | None = None,
    job_type_ids: Column | None = None,
) -> Column:
    """Build the URL of one search results page, sorted newest first. Null parameters are omitted.

    Short keywords are quoted and the country is appended to bare zip codes, because the job board
    would otherwise fuzzy-match them.
    """
    encoded_keyword = replace(keyword, lit(" "), lit("%20"))
    quote = when(length(keyword) < 4, "%22").otherwise("")
    country_suffix = (
        when(is_digits(location, 5), ", United States")
        .when(is_digits(location, 6), ", India")
        .otherwise("")
    )
    # Query parameters, in the order the job board expects.
    parameters = {
        "keywords": concat(quote, encoded_keyword, quote),
        "location": concat(location, country_suffix),
        "f_TPR": timespan,
        "start": start,
        "f_E": empty_to_null(
            array_join(lit(experience_levels).cast("array<string>"), ",")
        ),
        "f_D": distance,
        "distance": distance,
        "sortBy": "DD",
        "origin": "JOB_SEARCH_PAGE_LOCATION_AUTOCOMPLETE",
        "refresh": "true",
        TITLE_FILTER_PARAMETER: title_ids,
        JOB_TYPE_FILTER_PARAMETER: job_type_ids,
    }
    pairs = [
        concat(lit(f"{name}="), lit(v).cast("string")) for name, v in parameters.items()
    ]
    base_url = lit(f"https://www.{BOARD_DOMAIN.text()}/jobs/search/?")
    return concat(base_url, concat_ws("&", *pairs))
