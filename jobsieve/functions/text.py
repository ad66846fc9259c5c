"""String and array expressions with Unicode-aware trimming, casing and word boundaries."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

ColumnOrName = Column | str

# The characters with Unicode's White_Space property; Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_CHARACTER = r"[\p{L}\p{N}_]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing `WHITE_SPACE` characters."""
    return btrim(text, lit(WHITE_SPACE))


def or_default(value: ColumnOrName, default: object) -> Column:
    """Replace null with the literal ``default``."""
    return coalesce(value, lit(default))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return or_default(text, "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or whitespace-only."""
    return strip(null_to_empty(text)) == ""


def normalise(text: ColumnOrName) -> Column:
    """Trim and lowercase the text."""
    return lower(strip(text))


def get_first_line(text: ColumnOrName) -> Column:
    """Return the text before the first line feed, trimmed."""
    return strip(substring_index(text, "\n", 1))


def to_single_line(text: ColumnOrName) -> Column:
    """Replace line feeds with spaces; null becomes an empty string."""
    return replace(null_to_empty(text), lit("\n"), lit(" "))


def is_digits(text: ColumnOrName, length: int | None = None) -> Column:
    """Return whether the text consists only of digits 0-9, exactly ``length`` of them if given."""
    quantifier = "+" if length is None else f"{{{length}}}"
    return as_column(text).rlike(rf"\A[0-9]{quantifier}\z")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal ``substrings``."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def split_comma_separated(text: ColumnOrName) -> Column:
    """Split on commas into trimmed, non-empty strings; null becomes an empty array."""
    return array_remove(transform(split(null_to_empty(text), ","), strip), "")


def drop_empty_items(items: ColumnOrName) -> Column:
    """Remove nulls and empty strings from an array; a null array becomes empty."""
    return coalesce(F.filter(items, lambda item: item != ""), array())


def array_or_default(items: Column, fallback: Column) -> Column:
    """Return the array, or ``fallback`` if it is null or empty."""
    return when(size(items) > 0, items).otherwise(fallback)


def find_first(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null."""
    return get(F.filter(items, predicate), 0)
