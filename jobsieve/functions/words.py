"""Whole-word matching for phrases stored in DataFrame columns.

Using a regex for each candidate's filter would require recompiling it for every row. Instead, word
boundaries are marked with a line feed, which `to_single_line` output cannot contain. Marking the
phrase the same way reduces whole-word matching to a substring search.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from jobsieve.functions.text import (
    WORD_CHARACTER,
    ColumnOrName,
    as_column,
    contains_any,
    find_first,
    to_single_line,
)

WORD_BOUNDARY = "\n"

# Maps alternate lowercase letters to their standard form.
CASE_FOLD_OVERRIDES = {"ı": "i", "ſ": "s", "µ": "μ", "ς": "σ"}


def fold_case(text: ColumnOrName) -> Column:
    """Case-fold each character for case-insensitive comparison."""
    folded = lower(replace(text, lit("İ"), lit("i")))
    for variant, standard in CASE_FOLD_OVERRIDES.items():
        folded = replace(folded, lit(variant), lit(standard))
    has_special_casing = contains_any(as_column(text), ["İ", "Σ", *CASE_FOLD_OVERRIDES])
    return when(has_special_casing, folded).otherwise(lower(text))


def extract_terms(text: ColumnOrName) -> Column:
    """Return the distinct case-folded word unigrams and bigrams in the text."""
    words = regexp_extract_all(fold_case(text), lit(f"{WORD_CHARACTER}+"), 0)
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda word, next_word: concat_ws(" ", word, next_word)
    )
    return array_union(words, bigrams)


def _insert_word_boundaries(folded: Column) -> Column:
    return regexp_replace(
        folded, f"{WORD_CHARACTER}+", f"{WORD_BOUNDARY}$0{WORD_BOUNDARY}"
    )


def _enclose(text: Column, delimiter: str) -> Column:
    return concat(lit(delimiter), text, lit(delimiter))


def mark_boundaries(text: ColumnOrName) -> Column:
    """Return case-folded, single-line text with `WORD_BOUNDARY` around every word."""
    return _insert_word_boundaries(to_single_line(fold_case(text)))


def _build_search_key(folded: Column) -> Column:
    marked = btrim(_insert_word_boundaries(folded), lit(WORD_BOUNDARY))
    return when(~folded.contains("\n"), _enclose(marked, WORD_BOUNDARY))


def needle(phrase: ColumnOrName) -> Column:
    """Return the search key for ``phrase`` in boundary-marked text, or null if it cannot match."""
    return _build_search_key(fold_case(phrase))


def prepare_phrases(phrases: ColumnOrName) -> Column:
    """Precompute each phrase's search key and fast-path forms for `find_first_whole_word`."""

    def prepare_phrase(phrase: Column, folded: Column) -> Column:
        has_word_edges = folded.rlike(
            rf"(?s)\A{WORD_CHARACTER}(?:.*{WORD_CHARACTER})?\z"
        )
        return struct(
            phrase.alias("phrase"),
            folded.alias("folded"),
            when(has_word_edges, _enclose(folded, " ")).alias("spaced"),
            _build_search_key(folded).alias("needle"),
        )

    return zip_with(phrases, transform(phrases, fold_case), prepare_phrase)


def _find_first_match(
    text: Column, items: ColumnOrName, predicate: Callable[..., Column]
) -> Column:
    def search(bound_text: Column) -> Column:
        return find_first(items, lambda item: predicate(bound_text, item))

    # Bind the text to a lambda variable so it is evaluated once rather than once per item.
    return transform(array(text), search)[0]


def find_first_whole_word(text: ColumnOrName, phrases: ColumnOrName) -> Column:
    """Return the first phrase from `prepare_phrases` that matches as whole words, or null."""

    def contains_phrase(folded: Column, phrase: Column) -> Column:
        # Fast path: most phrases are absent or space-delimited, so boundary marking is skipped.
        return folded.contains(phrase["folded"]) & (
            folded.contains(phrase["spaced"])
            | _insert_word_boundaries(folded).contains(phrase["needle"])
        )

    return _find_first_match(
        _enclose(to_single_line(fold_case(text)), " "), phrases, contains_phrase
    )["phrase"]


def find_first_substring(text: ColumnOrName, words: ColumnOrName) -> Column:
    """Return the first of ``words`` that is a case-insensitive substring of the text, or null."""
    return _find_first_match(
        lower(to_single_line(text)), words, lambda line, w: line.contains(lower(w))
    )
