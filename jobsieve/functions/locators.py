"""Compile page extraction rules to expressions over the columns from `sources.pages.with_xml`."""

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    split,
    transform,
    try_element_at,
    when,
)

from jobsieve.functions.css import (
    UnsupportedRuleError,
    build_attribute_predicate,
    css_to_xpath,
)
from jobsieve.functions.text import contains_any, strip

# Locator strategies resolved by a page index lookup, mapped to their key prefixes.
_STRATEGY_CSS_PREFIXES = {"class name": ".", "id": "#"}

_PLAIN_XPATH = re.compile(r"(?://?(?:\*|[\w-]+)(?:\[@[\w-]+(?:='[^']*')?\])*)+")
_PSEUDO_CLASS_OR_FLAG = re.compile(r""":|["'\s][iIsS]\s*\]""")
_LITERAL_OR_INNER_PREDICATE = re.compile(r""""[^"]*"|'[^']*'|\[[^\[\]"']*\]""")
_VALUE_STEP = re.compile(r"@|attribute\s*::|(?:text|node)\s*\(")


def to_xpath(strategy: str | None, selector: str) -> str:
    """Convert a locator strategy and selector to an XPath expression."""
    if strategy == "xpath":
        return selector
    if strategy == "class name":
        return "//*" + build_attribute_predicate("class", "~=", selector)
    if strategy in ("id", "name"):
        return "//*" + build_attribute_predicate(strategy, "=", selector)
    if strategy in ("css selector", "tag name"):
        return css_to_xpath(selector)
    raise UnsupportedRuleError(f"can't read {selector!r} as {strategy}")


def _build_page_prefilter(strategy: str, selector: str) -> Column:
    """Build a cheap prefilter that is true for every page the selector matches.

    Each XPath call reparses the page, so skip pages that don't contain the selector's tokens.
    """
    if strategy == "xpath":
        can_prefilter = _PLAIN_XPATH.fullmatch(selector)
    else:
        can_prefilter = not _PSEUDO_CLASS_OR_FLAG.search(selector)
    if not can_prefilter:
        return lit(True)

    def contains_token(token: str) -> Column:
        return contains_any(col("xml"), sorted({token, token.lower()}))

    def contains_all_tokens(alternative: str) -> Column:
        tokens = sorted(
            re.findall(r"[A-Za-z0-9_-]+", alternative), key=len, reverse=True
        )
        return reduce(and_, map(contains_token, tokens), lit(True))

    return reduce(or_, map(contains_all_tokens, selector.split(",")))


def _may_select_value_nodes(xpath: str) -> bool:
    """Return whether the XPath may select attributes or text nodes, ignoring its predicates."""
    removed = True
    while removed:
        xpath, removed = _LITERAL_OR_INNER_PREDICATE.subn("", xpath)
    return bool(_VALUE_STEP.search(xpath))


def extract_node_spans(strategy: str, selector: str) -> Column:
    """Return the ``[first, length]`` span of descendant nodes for each matching element.

    Node indexes are 1-based, and the element itself is node ``first - 1``. The result is null or
    empty if nothing matches.
    """
    if strategy in _STRATEGY_CSS_PREFIXES:
        spans = try_element_at(
            "spans", lit(_STRATEGY_CSS_PREFIXES[strategy] + selector)
        )
    else:
        matches = F.xpath("xml", lit(f"({to_xpath(strategy, selector)})/@_span"))
        spans = when(_build_page_prefilter(strategy, selector), matches)
    return transform(spans, lambda span: split(span, " ").cast("array<int>"))


def extract_texts(strategy: str, selector: str) -> Column:
    """Return the text of each matching element; the result is null or empty if nothing matches.

    Attributes and text nodes selected by an XPath are trimmed and appended, unless they are blank.
    """

    def get_span_text(span: Column) -> Column:
        return array_join(F.slice("texts", span[0], span[1]), "\n")

    texts = transform(extract_node_spans(strategy, selector), get_span_text)
    if strategy == "xpath" and _may_select_value_nodes(selector):
        values = F.xpath("xml", lit(f"({selector})[name() != '_span']"))
        return concat(
            texts, F.filter(transform(values, strip), lambda text: text != "")
        )
    return texts
