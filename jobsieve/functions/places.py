"""Parse city, state, zip code and country from free-text locations."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lower, split_part, when

from jobsieve.functions.text import (
    NON_WORD_CHARACTER,
    WORD_CHARACTER,
    ColumnOrName,
    regexp_extract_or_null,
    is_digits,
    null_to_empty,
    strip,
)

USA = "USA"
INDIA = "India"


def _extract_standalone_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first match of ``pattern`` with no adjacent word character, or null."""
    # A lookbehind would see only half the surrogate pair of a non-BMP letter.
    return regexp_extract_or_null(
        text, rf"(?:\A|{NON_WORD_CHARACTER})({pattern})(?!{WORD_CHARACTER})"
    )


def extract_postal_code(location: ColumnOrName) -> Column:
    """Return the first standalone five- or six-digit postal code in a search location, or null."""
    return _extract_standalone_match(location, "[0-9]{5,6}")


def _get_location_part(location: Column, index: int) -> Column:
    part = strip(split_part(location, lit(","), lit(index)))
    return when(location.contains(","), part).otherwise("")


def city(location: Column) -> Column:
    """Return the first comma-separated part, or an empty string if there is no comma."""
    return _get_location_part(location, 1)


def state(location: Column) -> Column:
    """Return the second comma-separated part, or an empty string if there is no comma."""
    return _get_location_part(location, 2)


def resolve_position_zip(zipcode: Column, location: Column) -> Column:
    """Return the search zip code if numeric, else one from the location, else an empty string."""
    search_zip = strip(zipcode)
    location_zip = null_to_empty(_extract_standalone_match(location, "[0-9]{5}"))
    return when(is_digits(search_zip), search_zip).otherwise(location_zip)


def infer_country_basis(
    zipcode: Column, location: Column, whole_words: bool = False
) -> Column:
    """Return the name of the rule that determines a published position's country.

    The backend matches substrings, so it classifies Indianapolis as India. Set ``whole_words``
    to match on word boundaries instead.
    """

    def contains_pattern(text: Column, pattern: str) -> Column:
        text = lower(text)
        return (
            _extract_standalone_match(text, pattern).isNotNull()
            if whole_words
            else text.rlike(pattern)
        )

    return (
        when(is_digits(strip(zipcode), 5), "zip")
        .when(
            contains_pattern(zipcode, "india") | contains_pattern(location, "india"),
            "india",
        )
        .when(contains_pattern(location, "united states|usa"), "usa")
        .when(contains_pattern(location, "remote"), "remote")
        .otherwise("default")
    )


def resolve_published_country(basis: Column, default: str = USA) -> Column:
    """Map an `infer_country_basis` result to the country used in bulk documents."""
    country = when(basis == "india", INDIA)
    return (
        country if default == USA else country.when(basis == "default", default)
    ).otherwise(USA)


def table_country(zipcode: Column) -> Column:
    """Infer the country for the backend's position table from the zip code length alone."""
    return when(length(zipcode) == 5, USA).otherwise(INDIA)


def search_country(zipcode: Column) -> Column:
    """Return the country assumed when searching by zip code only, or null."""
    return when(is_digits(zipcode, 5), USA).when(is_digits(zipcode, 6), INDIA)
