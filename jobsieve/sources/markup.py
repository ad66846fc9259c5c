"""HTML parser for result pages. Runs inside Spark tasks, one page at a time."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import escape, unescape
from html.entities import html5

from jobsieve.functions.text import WHITE_SPACE

NO_RESULTS_TEXT = "No matching jobs found"

# CSS classes for the job board's two layouts, with the signed-in layout first.
CARD_CLASSES = ("result-card", "guest-card")
COMPANY_CLASSES = ("card-employer", "employer-name")
PLACE_CLASSES = ("card-place", "place-name")

# Maps a substring of a filter form's legend to its section name.
FORM_SECTIONS = {"title": "title", "job type": "job_type"}

# From the HTML standard: void elements, and start tags that implicitly close an open element
# (first set) unless a scope boundary element (second set) was opened after it.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
PARAGRAPH_CLOSING_TAGS = set(
    "address article aside blockquote dd details div dl dt fieldset figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split()
)
SIBLING_CLOSING_RULES = {
    "li": ({"li"}, PARAGRAPH_CLOSING_TAGS - {"address", "div", "p"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, PARAGRAPH_CLOSING_TAGS),
}

# A token is a run of text plus the markup after it. A tag truncated at end of input is dropped.
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_INSIDE_TAG = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))*+)
    (?: <(script|style|title|textarea)(?=[\s/>])({_INSIDE_TAG})>(.*?)(?=</\2[\s/>]|\Z)
      | <(/?)([a-z][^\s/>]*+)({_INSIDE_TAG})>
      | <!--(?:-?>|.*?(?:--!?>|\Z)) | </?[a-z].* | <[^>]*+>? | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(rf"([^\s/][^\s/=]*+)(?:\s*+=\s*+({_VALUE}))?", re.ASCII)
_ENTITY = re.compile(r"&(#?[A-Za-z0-9]+[;=]?)")
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_CLASS_NAME = re.compile(r"[^ \t\n\f\r]+")
_XML_NAME = re.compile(r"(?!xml)[a-z_][a-z0-9_.-]*")
_INVALID_XML_CHARS = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff]")


@dataclass(slots=True)
class Element:
    """An HTML element whose descendants are ``page.nodes[start:end]``."""

    tag: str
    attributes: dict[str, str]
    classes: list[str]
    start: int
    end: int


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight digits.

    Eight digits already exceed the Unicode range, and thousands of digits would raise an error.
    """
    return unescape(_DECIMAL_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only complete entities, so the '&curren' in '&currentJobId=' is left intact."""
    return (
        _decode_entities(entity[0])
        if entity[1] in html5 or entity[1][0] == "#"
        else entity[0]
    )


def _read_attributes(written: str) -> tuple[dict[str, str], list[str]]:
    """Parse a tag's attributes and class names. Duplicate attributes keep their first value."""
    attributes = {}
    for name, value in _ATTRIBUTE.findall(written):
        unquoted = value[1:-1] if value.startswith(("'", '"')) else value
        attributes.setdefault(
            name.lower(), _ENTITY.sub(_decode_attribute_entity, unquoted)
        )
    return attributes, _CLASS_NAME.findall(attributes.get("class", ""))


class Page:
    """A page parsed with browser rules into a flat list of elements and text in document order."""

    def __init__(self, html: str):
        self.nodes: list[Element | str] = []
        self._open: list[Element] = []
        self._open_tags: list[str] = []
        self._in_text = False
        self._read_attributes = cache(_read_attributes)
        tokens = _TOKEN.findall(html.replace("\r\n", "\n").replace("\r", "\n"))
        for (
            text,
            raw_tag,
            raw_attributes,
            raw_text,
            closing_slash,
            tag,
            attributes,
        ) in tokens:
            if text:
                self._add_text(text)
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag:
                self._start(raw_tag.lower(), raw_attributes)
                if raw_tag.lower() not in ("script", "style"):
                    self._add_text(raw_text)
            else:
                self._in_text = False
        self._close_from(0)

    def elements(
        self, within: Element | None = None, tag: str | None = None
    ) -> Iterator[Element]:
        nodes = self.nodes[within.start : within.end] if within else self.nodes
        return (n for n in nodes if isinstance(n, Element) and tag in (None, n.tag))

    def text(self, element: Element) -> str:
        """Return the element's trimmed, non-empty text nodes, one per line."""
        nodes = self.nodes[element.start : element.end]
        return "\n".join(
            filter(None, [n.strip(WHITE_SPACE) for n in nodes if isinstance(n, str)])
        )

    def _add_text(self, written: str) -> None:
        text = _decode_entities(written)
        self.nodes.append(self.nodes.pop() + text if self._in_text else text)
        self._in_text = True

    def _start(self, tag: str, attributes: str) -> None:
        self._in_text = False
        if tag in SIBLING_CLOSING_RULES:
            self._close_nearest(*SIBLING_CLOSING_RULES[tag])
        if tag in PARAGRAPH_CLOSING_TAGS and "p" in self._open_tags:
            self._close_nearest({"p"}, {"button", "table"})
        start = len(self.nodes) + 1
        element = Element(tag, *self._read_attributes(attributes), start, start)
        self.nodes.append(element)
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_tags.append(tag)

    def _end(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if self._open_tags and self._open_tags[-1] == tag:
            self._close_from(-1)
        else:
            self._close_nearest({tag}, {"ul", "ol"} if tag == "li" else set())

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self._open_tags) - 1, -1, -1):
            if self._open_tags[depth] in tags:
                self._close_from(depth)
                return
            if self._open_tags[depth] in boundary_tags:
                return

    def _close_from(self, depth: int) -> None:
        self._in_text = False
        for element in self._open[depth:]:
            element.end = len(self.nodes)
        del self._open[depth:], self._open_tags[depth:]


def read_cards(html: str) -> dict:
    """Extract the page title and result cards."""
    page = Page(html)
    divs = () if NO_RESULTS_TEXT in html else page.elements(tag="div")
    cards = [
        _parse_card(page, div)
        for div in divs
        if "data-job-id" in div.attributes
        or any(name in div.classes for name in CARD_CLASSES)
    ]
    return {
        "title": next(map(page.text, page.elements(tag="title")), None),
        "cards": cards,
    }


def _parse_card(page: Page, card: Element) -> dict:
    descendants = list(page.elements(card))

    def find_text_by_class(classes: tuple[str, ...]) -> str | None:
        return next(
            (
                page.text(e)
                for name in classes
                for e in descendants
                if name in e.classes
            ),
            None,
        )

    card_link = card.attributes.get("href") or card.attributes.get("data-href")
    links = [
        card_link,
        *(e.attributes.get("href") for e in descendants if e.tag == "a"),
    ]
    return {
        "attr_id": card.attributes.get("data-job-id"),
        "hrefs": [link for link in links if link],
        "card_text": page.text(card),
        "company_text": find_text_by_class(COMPANY_CLASSES),
        "location_text": find_text_by_class(PLACE_CLASSES),
    }


def read_form_labels(html: str) -> dict:
    """Extract labels from known filter form sections, assigning each to its innermost section."""
    page = Page(html)
    labels_by_start = {}
    for fieldset in page.elements(tag="fieldset"):
        legend = next(map(page.text, page.elements(fieldset, "legend")), "").lower()
        section = next(
            (name for keyword, name in FORM_SECTIONS.items() if keyword in legend), None
        )
        if section:
            labels_by_start |= {
                e.start: (section, e) for e in page.elements(fieldset, "label")
            }
    labels, counts = [], Counter()
    for section, label in (labels_by_start[start] for start in sorted(labels_by_start)):
        labels.append(
            {"section": section, "label_no": counts[section], "text": page.text(label)}
        )
        counts[section] += 1
    return {"labels": labels}


def read_class_names(html: str) -> dict:
    """Extract the distinct CSS class names used on the page."""
    return {
        "classes": sorted({name for e in Page(html).elements() for name in e.classes})
    }


def read_as_xml(html: str) -> dict:
    """Convert a page to well-formed XML for Spark's XPath functions, with ``texts`` by node index.

    Each element gets a ``_span="first length"`` attribute giving its 1-based slice of ``texts``.
    ``spans`` maps '.class' and '#id' selectors to the spans of the matching elements.
    ``hrefs`` maps 1-based node indexes to links.
    """
    page = Page(html)
    parts = []
    open_tags = []
    spans = defaultdict(list)
    for index, node in enumerate([*page.nodes, ""]):
        while open_tags and open_tags[-1][0] <= index:
            parts.append(f"</{open_tags.pop()[1]}>")
        if isinstance(node, str):
            parts.append(escape(node))
            continue
        span = f"{node.start + 1} {node.end - node.start}"
        for name in set(node.classes):
            spans[f".{name}"].append(span)
        if "id" in node.attributes:
            spans[f"#{node.attributes['id']}"].append(span)
        tag = node.tag if _XML_NAME.fullmatch(node.tag) else "unknown"
        attributes = node.attributes | {"_span": span}
        xml_attrs = (
            f' {n}="{escape(v)}"'
            for n, v in attributes.items()
            if _XML_NAME.fullmatch(n)
        )
        parts.append(f"<{tag}{''.join(xml_attrs)}>")
        open_tags.append((node.end, tag))
    xml = _INVALID_XML_CHARS.sub(" ", "".join(parts)).strip()
    return {
        "xml": xml if xml.startswith("<html ") else f"<html>{xml}</html>",
        "texts": [
            n.strip(WHITE_SPACE) or None if isinstance(n, str) else None
            for n in page.nodes
        ],
        "spans": [*spans.items()],
        "hrefs": {
            e.start: e.attributes["href"]
            for e in page.elements()
            if "href" in e.attributes
        },
    }
