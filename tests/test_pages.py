"""Test the HTML parsing jobs against an element tree built with the standard library's parser."""

import re
from collections import Counter
from html.parser import HTMLParser
from operator import itemgetter
from xml.etree.ElementTree import Element, SubElement, fromstring

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsieve.functions.css import UnsupportedRuleError
from jobsieve.functions.locators import to_xpath
from jobsieve.plans.selectors import (
    extract_by_rules,
    selector_driven_extraction,
    selector_sync,
)
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.markup import read_as_xml, read_cards
from tests.support import (
    ExpectedResults,
    at,
    to_multiset,
    card,
    create_df,
    group_records,
    land,
    collect_records,
    reported,
    parametrize_runs,
)


class HtmlTreeParser(HTMLParser):
    """Parse HTML into an element tree, using ``#text`` elements to keep text nodes separate."""

    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("root")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "input", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if depths := [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def parse_pages(run) -> list[tuple[dict, Element]]:
    pages = run.expected["result_pages"]
    return [
        (page, HtmlTreeParser(page["html"]).path[0])
        for page in pages
        if page["html"] is not None
    ]


def text_of(element: Element) -> str:
    return "\n".join(text.strip() for text in element.itertext() if text.strip())


def find_by_class(root: Element, class_name: str | None) -> list[Element]:
    return [
        element
        for element in root.iter()
        if class_name in element.get("class", "").split()
    ]


def extract_expected_cards(page: dict, root: Element) -> list[dict]:
    def find_first_text(div: Element, *class_names: str) -> str | None:
        return next(
            (
                text_of(element)
                for name in class_names
                for element in find_by_class(div, name)
            ),
            None,
        )

    def extract_links(div: Element) -> list[str]:
        card_href = div.get("href") or div.get("data-href")
        return [
            link
            for link in (card_href, *(a.get("href") for a in div.iter("a")))
            if link
        ]

    class_matches = find_by_class(root, "result-card") + find_by_class(
        root, "guest-card"
    )
    divs = [
        div
        for div in root.iter("div")
        if "data-job-id" in div.attrib or div in class_matches
    ]
    return [
        {
            "page_id": page["page_id"],
            "pos": pos,
            "attr_id": div.get("data-job-id"),
            "hrefs": "\n".join(extract_links(div)),
            "card_text": text_of(div),
            "company_text": find_first_text(div, "card-employer", "employer-name"),
            "location_text": find_first_text(div, "card-place", "place-name"),
        }
        for pos, div in enumerate(
            [] if "No matching jobs found" in page["html"] else divs
        )
    ]


@parametrize_runs("page_cards")
def test_cards_are_extracted_from_pages(run):
    assert to_multiset(run.rows) == to_multiset(
        row for parsed in parse_pages(run) for row in extract_expected_cards(*parsed)
    )


@parametrize_runs("page_outcomes")
def test_every_page_gets_an_outcome(run):
    outcomes = {
        page["page_id"]: ("not_kept", 0, None) for page in run.expected["result_pages"]
    }
    for page, root in parse_pages(run):
        card_count = len(extract_expected_cards(page, root))
        has_no_results_message = "No matching jobs found" in page["html"]
        outcome = (
            "no_results"
            if has_no_results_message
            else "cards" if card_count else "no_cards"
        )
        outcomes[page["page_id"]] = (
            outcome,
            card_count,
            next(map(text_of, root.iter("title")), None),
        )
    expected = Counter((page_id, *outcome) for page_id, outcome in outcomes.items())
    assert to_multiset(run.rows, "page_id", "outcome", "cards", "title") == expected


@parametrize_runs("pages_to_postings")
def test_postings_use_first_card_of_each_new_job(run, tmp_path):
    pages = sorted(
        parse_pages(run),
        key=lambda parsed: (parsed[0]["fetched_at"], parsed[0]["page_id"]),
    )
    extracted_cards = [
        (page, fields)
        for page, root in pages
        for fields in extract_expected_cards(page, root)
    ]
    cards = [
        card(card_id, seen_at=page["fetched_at"], search_location="")
        | fields
        | {"hrefs": fields["hrefs"].split("\n")}
        for card_id, (page, fields) in enumerate(extracted_cards)
    ]
    card_records = ExpectedResults(land(tmp_path, job_cards=cards))["card_records"]
    known_job_ids = {row["job_id"] for row in run.expected["extracted_jobs"]}
    postings = []
    for job_id, rows in group_records(
        sorted(card_records, key=lambda row: row["card_id"]), "job_id"
    ).items():
        page_ids = [cards[row["card_id"]]["page_id"] for row in rows]
        if job_id not in known_job_ids:
            page_fields = {"page_id": page_ids[0], "pages": len(set(page_ids))}
            postings.append(
                rows[0] | page_fields | {"fetched_at": rows[0]["date_extracted"]}
            )
    columns = "job_id url title company location is_easy_apply page_id fetched_at pages".split()
    assert to_multiset(run.rows, *columns) == to_multiset(postings, *columns)
    pages_without_cards = sum(not extract_expected_cards(*parsed) for parsed in pages)
    assert reported(run.out_dir, run.name)["pages_without_cards"] == pages_without_cards


@parametrize_runs("filter_label_match")
def test_labels_use_first_matching_filter(run):
    active_candidate_ids = {
        entry["config_id"]: entry["candidate_id"]
        for entry in run.expected["active_entries"]
    }
    configs = run.expected["candidate_configs"]
    active_configs = {
        active_candidate_ids[row["config_id"]]: row
        for row in configs
        if row["config_id"] in active_candidate_ids
    }
    expected = Counter()
    for page, root in parse_pages(run):
        labels = {"title": [], "job_type": [], None: []}
        for fieldset in root.iter("fieldset"):
            legend = next(map(text_of, fieldset.iter("legend")), "").lower()
            section = (
                "title"
                if "title" in legend
                else "job_type" if "job type" in legend else None
            )
            labels[section] += [
                text_of(e).split("\n")[0].strip() for e in fieldset.iter("label")
            ]
        for section in ("title", "job_type"):
            filters = (
                active_configs.get(page["candidate_id"], {}).get(f"{section}_filters")
                or []
            )
            for label_no, label in enumerate(labels[section]):
                for phrase in (
                    phrase.strip() for phrase in filters if phrase and phrase.strip()
                ):
                    lookbehind = (
                        r"(?<!\.)"
                        if (section, phrase.upper()) == ("title", "AI")
                        else ""
                    )
                    if re.search(
                        rf"{lookbehind}\b{re.escape(phrase)}\b", label, re.IGNORECASE
                    ):
                        expected[page["page_id"], section, label_no, label, phrase] += 1
                        break
    assert (
        to_multiset(
            run.rows, "page_id", "section", "label_no", "label", "matched_filter"
        )
        == expected
    )


def evaluate_selector_rule(rule: dict, root: Element) -> tuple[str, list[Element]]:
    """Apply a class, id or simple XPath rule and return which selector matched and its elements."""
    for matched_by in ("primary", "fallback"):
        selector = rule[f"{matched_by}_value"]
        if rule["strategy"] == "class name":
            elements = find_by_class(root, selector)
        else:
            xpath = f"//*[@id='{selector}']" if rule["strategy"] == "id" else selector
            elements = root.findall(f".{xpath}") if selector else []
        if elements:
            return matched_by, elements
    return "missed", []


@parametrize_runs("selector_coverage")
def test_coverage_counts_each_page_once_per_rule(run):
    pages, expected = parse_pages(run), []
    for rule in run.expected["selector_sync"]:
        if rule["strategy"] == "class name":
            outcomes = Counter(
                evaluate_selector_rule(rule, root)[0] for _, root in pages
            )
            rule_fields = {
                "name": rule["name"],
                "locator": rule["primary_value"] or rule["fallback_value"],
                "has_fallback": rule["fallback_value"] is not None,
            }
            counts = {
                f"{name}_pages": outcomes[name]
                for name in ("primary", "fallback", "missed")
            }
            expected.append(rule_fields | counts)
    assert to_multiset(run.rows) == to_multiset(expected)


@parametrize_runs("selector_driven_extraction")
def test_selector_extraction_matches_element_tree_reference(run):
    rules = [
        rule
        for rule in run.expected["selector_sync"]
        if rule["strategy"] != "css selector"
    ]
    expected = Counter()
    for page, root in parse_pages(run):
        for rule in rules:
            matched_by, elements = evaluate_selector_rule(rule, root)
            for match_no, element in enumerate(elements):
                expected[
                    page["page_id"],
                    rule["name"],
                    matched_by,
                    match_no,
                    text_of(element),
                ] += 1
    rows = [row for row in run.rows if row["name"] in {rule["name"] for rule in rules}]
    assert (
        to_multiset(rows, "page_id", "name", "matched_by", "match_no", "text")
        == expected
    )


LONG_XPATH_PREDICATE = (
    "contains(translate(text(), 'FOUR', 'four'), 'four') and not(.//h3) or @data-x"
)


def test_applies_css_and_xpath_rules_and_skips_invalid_selectors(spark):
    html = """<div class="Pill x"><a href="/a?b&amp;c" name=go>one</a><p><a>two</a></p></div>
        <span data-role="it's, ok">three</span><b>four</b><I>five</I>
        <ul><li>1<li class=x> 2 <li>3<li>4</ul>"""
    cases = {
        "child": ("css selector", "DIV.Pill > a", None, ["one"]),
        "descendant": ("css selector", ".Pill a", None, ["one", "two"]),
        "list": ("css selector", ".absent, i", None, ["five"]),
        "siblings": ("css selector", "span + b, span ~ i", None, ["four", "five"]),
        "ends": ("css selector", "[href$='b&c']", None, ["one"]),
        "quoted": ("css selector", '[data-role^="it\'s, o"]', None, ["three"]),
        "case": ("class name", "pill", None, []),
        "named": ("name", "go", None, ["one"]),
        "tag": ("tag name", "b", None, ["four"]),
        "function": (
            "xpath",
            "//a[not(contains(@href, 'absent'))]",
            None,
            ["one", "two"],
        ),
        "union": (
            "xpath",
            " | ".join(f"//{tag}[{LONG_XPATH_PREDICATE}]" for tag in "bipq"),
            None,
            ["four"],
        ),
        "first": ("css selector", "li:first-child", None, ["1"]),
        "last": ("css selector", "ul :last-child", None, ["4"]),
        "not": (
            "css selector",
            "li:not(.x, .absent):not(:last-child)",
            None,
            ["1", "3"],
        ),
        "odd": ("css selector", "li:nth-child(odd)", None, ["1", "3"]),
        "up to": ("css selector", "li:nth-child(-n + 2)", None, ["1", "2"]),
        "from the end": ("css selector", "li:nth-last-of-type(2)", None, ["3"]),
        "has": ("css selector", "p:has(> a)", None, ["two"]),
        "any case": ("css selector", "a[href='/A?B&C' i]", None, ["one"]),
        "attribute": ("xpath", "//a/@href", None, ["/a?b&c"]),
        "text": ("xpath", "//li[@class]/text() | //i", None, ["five", "2"]),
        "number": ("xpath", "count(//li)", None, []),
        "pseudo": ("css selector", "a:hover", "b", ["four"]),
        "broken": ("xpath", "//a[", "//i", ["five"]),
    }
    rules_df = create_df(
        [(name, *case[:3]) for name, case in cases.items()],
        "name string, strategy string, primary_value string, fallback_value string",
    )
    pages_df = create_df([(1, html), (2, None), (3, "")], "page_id bigint, html string")
    matches, invalid_locators = extract_by_rules(rules_df, pages_df)
    assert {locator.rule for locator in invalid_locators} == {
        "number",
        "pseudo",
        "broken",
    }
    matches = group_records(collect_records(matches.orderBy("match_no")), "name")
    texts = {name: [row["text"] for row in matches.get(name, [])] for name in cases}
    assert texts == {name: case[3] for name, case in cases.items()}


def test_over_a_thousand_rules_are_synced_and_applied(spark, tmp_path, out):
    base_rule = {"shape": "single", "strategy": "id"}
    rules = [
        dict(
            base_rule,
            rule_id=n,
            released_at=at(hours=n),
            name=f"r{n}",
            primary_value=f"e{n}",
        )
        for n in range(1001)
    ]
    rules[5]["strategy"] = "telepathy"
    html = "".join(f"<b id=e{n}>r{n}</b>" for n in range(1001))
    pages = [{"page_id": 1, "html": html}]
    data_dir = land(tmp_path / "in", selector_rules=rules, result_pages=pages)
    assert selector_sync(spark, data_dir).count() == 1001
    matches_df = selector_driven_extraction(spark, data_dir, out.path)
    assert matches_df.filter("name = text").count() == 1000
    (invalid_rule,) = collect_records(SnapshotTable(out / "unreadable_rules").read())
    assert (invalid_rule["rule"], invalid_rule["reason"]) == (
        "r5",
        "can't read 'e5' as telepathy",
    )


def apply_button(
    page: dict, pane_id: str, xpaths: list[str]
) -> tuple[dict | None, str | None]:
    root = HtmlTreeParser(page["html"] or "").path[0]
    scope = next(iter(root.findall(f".//*[@id='{pane_id}']")), root)
    for matched_by, xpath in zip(
        ("primary", "fallback"), [] if page["is_easy_apply"] else xpaths
    ):
        for button in scope.findall(xpath):
            return {
                "href": button.get("href"),
                "opened_url": page["opened_url"],
            }, matched_by
    return None, None


@parametrize_runs("detail_apply_links")
def test_apply_link_uses_first_button_in_detail_pane(run, tmp_path):
    releases = sorted(
        run.expected["selector_rules"], key=itemgetter("released_at", "rule_id")
    )
    rules = {rule["name"]: rule for rule in releases}
    cards = []
    details_by_id = {}
    css_to_xpath = {
        "div.apply-link > a": "//div[@class='apply-link']/a",
        "[data-role='apply-link']": "//*[@data-role='apply-link']",
    }
    for page in run.expected["detail_pages"]:
        selectors = [
            rules["apply_link"][f"{kind}_value"] for kind in ("primary", "fallback")
        ]
        xpaths = [f".{css_to_xpath.get(selector, selector)}" for selector in selectors]
        button, matched_by = apply_button(
            page, rules["detail_pane"]["primary_value"], xpaths
        )
        text = "Easy Apply" if page["is_easy_apply"] else ""
        cards.append(
            card(page["detail_id"], page["job_id"], card_text=text, apply_button=button)
        )
        details_by_id[page["detail_id"]] = page | {"matched_by": matched_by}
    card_results = ExpectedResults(land(tmp_path, job_cards=cards))
    url_types = {
        row["card_id"]: row["job_url_type"]
        for row in card_results["job_positions_derived"]
    }
    expected = [
        details_by_id[row["card_id"]]
        | row
        | {"job_url_type": url_types[row["card_id"]]}
        for row in card_results["card_apply_urls"]
    ]
    columns = "apply_url", "detail_id", "how", "job_id", "job_url_type", "matched_by"
    assert to_multiset(run.rows) == to_multiset(expected, *columns)
    failed = [row for row in expected if row["how"] in ("no_button", "click_failed")]
    dead_letters = run.stored("dead_letter_details")
    assert to_multiset(dead_letters, "detail_id", "html") == to_multiset(
        failed, "detail_id", "html"
    )


def test_to_xpath_rejects_unknown_strategy():
    with pytest.raises(UnsupportedRuleError):
        to_xpath("telepathy", "a")


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("a<!-- x > y -->b", "a\nb"),
        ("1 < 2 &lt; 3 &copy", "1 < 2 < 3 ©"),
        ("a</span>b", "ab"),
        ("<style>p > a {}</style><SCRIPT>'</div>'</script >x", "x"),
        ("<img alt='>'>x", "x"),
        ("kept<a href='cut off", "kept"),
        ("kept<!-- cut off", "kept"),
        ("a\r\nb", "a\nb"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="endless entities"
        ),
    ],
)
def test_html_parsing_matches_browser_behavior(inside, text):
    assert read_cards(f"<div data-job-id>{inside}")["cards"][0]["card_text"] == text


def test_query_parameter_with_entity_prefix_is_preserved():
    (parsed_card,) = read_cards(
        '<div class=guest-card href="/?a&currentJobId=5&amp;copy=1">'
    )["cards"]
    assert parsed_card["hrefs"] == ["/?a&currentJobId=5&copy=1"]


def test_unclosed_card_ends_with_parent_list_item():
    page = read_cards("<ul><li><div data-job-id=1>a<li><div data-job-id=2>b</ul>c")
    assert [parsed_card["card_text"] for parsed_card in page["cards"]] == ["a", "b"]


MARKUP = "< </ > <!-- --> ' \" = & &# ; / a p li div html title script xmlns:x data-job-id".split()


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*MARKUP, " ", "<div ", "<html>"]) | st.text(max_size=2))
)
def test_arbitrary_text_parses_to_well_formed_xml(fragments):
    read_cards("".join(fragments))
    assert fromstring(read_as_xml("".join(fragments))["xml"]).tag == "html"
