"""Test that each task keeps a bounded number of parsed pages in memory, regardless of batch size."""

import pytest

from jobsieve.plans.details import detail_apply_links
from jobsieve.plans.pages import (
    find_matching_labels,
    page_cards,
    page_outcomes,
    pages_to_postings,
)
from jobsieve.plans.selectors import (
    RULES_PER_PASS,
    selector_coverage,
    selector_driven_extraction,
)
from jobsieve.session import configured
from jobsieve.sources import markup
from jobsieve.sources.pages import with_cards
from tests.support import at, to_multiset, create_df, land

PAGES = 200
MAX_PAGES_IN_MEMORY = 40
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_page_text(page_id: int) -> str:
    return f"Engineer {page_id}" + " and more" * 1000


def make_page_html(page_id: int) -> str:
    return f"<div class=result-card data-job-id={4_000_000_000 + page_id}>{make_page_text(page_id)}</div>"


@pytest.fixture(autouse=True)
def few_pages_held(monkeypatch):
    """Fail any task that holds more than `MAX_PAGES_IN_MEMORY` parsed pages at once."""

    def track_parsed_pages(parse):
        class TrackedPage(dict):
            held = 0

            def __init__(self, html):
                super().__init__(parse(html))
                type(self).held += 1
                if self.held > MAX_PAGES_IN_MEMORY:
                    raise MemoryError(f"{self.held} parsed pages are held")

            def __del__(self):
                type(self).held -= 1

        return TrackedPage

    for name in ("read_cards", "read_as_xml"):
        monkeypatch.setattr(markup, name, track_parsed_pages(getattr(markup, name)))


@pytest.fixture
def pages_sent(spark, monkeypatch):
    """Count pages sent to Python and fail if an Arrow batch exceeds `MAX_PAGES_IN_MEMORY` rows."""
    df_class = type(spark.range(0))
    page_counter = spark.sparkContext.accumulator(0)
    original_map_in_arrow = df_class.mapInArrow

    def tracked_map_in_arrow(df, func, schema):
        def check_and_count(batch):
            if batch.num_rows > MAX_PAGES_IN_MEMORY:
                raise MemoryError(f"{batch.num_rows} pages were sent at once")
            page_counter.add(batch.num_rows)
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_and_count, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", tracked_map_in_arrow)
    with configured(spark, {BATCH_BYTES_KEY: "64MB"}):
        yield page_counter
        assert spark.conf.get(BATCH_BYTES_KEY) == "64MB"


@pytest.fixture
def data_dir(tmp_path) -> str:
    pages = [
        {"page_id": n, "fetched_at": at(), "html": make_page_html(n)}
        for n in range(PAGES)
    ]
    rule = {"rule_id": 1, "name": "card", "released_at": at(), "shape": "single"}
    rule |= {"strategy": "class name", "primary_value": "result-card"}
    return land(tmp_path, result_pages=pages, selector_rules=[rule])


def test_pages_to_postings_uses_bounded_memory(spark, data_dir):
    actual = to_multiset(pages_to_postings(spark, data_dir), "page_id", "job_id")
    assert actual == {(n, str(4_000_000_000 + n)): 1 for n in range(PAGES)}


def test_selector_extraction_uses_bounded_memory(spark, data_dir):
    actual = to_multiset(selector_driven_extraction(spark, data_dir), "page_id", "text")
    assert actual == {(n, make_page_text(n)): 1 for n in range(PAGES)}


def test_page_cards_uses_bounded_memory(spark, data_dir):
    actual = to_multiset(page_cards(spark, data_dir), "page_id", "card_text")
    assert actual == {(n, make_page_text(n)): 1 for n in range(PAGES)}


def test_with_cards_preserves_row_alignment_for_large_and_null_pages():
    card_counts = [None, 100, 100, None, 0, 1, 50, None]
    rows = [
        (n, None if count is None else make_page_html(0) * count)
        for n, count in enumerate(card_counts)
    ]
    parsed_df = with_cards(create_df(rows, "page_id bigint, html string").coalesce(1))
    actual = to_multiset(
        parsed_df.selectExpr("page_id", "array_size(cards) AS cards"),
        "page_id",
        "cards",
    )
    assert actual == dict.fromkeys(enumerate(card_counts), 1)


@pytest.mark.parametrize(
    "count", [1, RULES_PER_PASS + 1], ids=["one_pass", "two_passes"]
)
def test_selector_extraction_sends_each_page_once_in_small_batches(
    spark, tmp_path, pages_sent, count
):
    pages = [{"page_id": n, "html": make_page_html(n)} for n in range(PAGES)]
    base_rule = {"released_at": at(), "shape": "single", "strategy": "class name"}
    rules = [
        base_rule
        | {
            "rule_id": n,
            "name": f"rule_{n}",
            "primary_value": None if n else "result-card",
        }
        for n in range(count)
    ]
    data_dir = land(tmp_path, result_pages=pages, selector_rules=rules)
    actual = to_multiset(selector_driven_extraction(spark, data_dir), "page_id", "text")
    assert actual == {(n, make_page_text(n)): 1 for n in range(PAGES)}
    assert pages_sent.value == PAGES


def test_selector_coverage_uses_small_batches(spark, data_dir, pages_sent):
    assert to_multiset(selector_coverage(spark, data_dir), "name", "primary_pages") == {
        ("card", PAGES): 1
    }
    assert pages_sent.value == PAGES


def test_detail_apply_links_uses_small_batches(spark, tmp_path, pages_sent):
    pages = [{"detail_id": n, "html": make_page_html(n)} for n in range(PAGES)]
    actual = to_multiset(
        detail_apply_links(spark, land(tmp_path, detail_pages=pages)), "detail_id"
    )
    assert actual == {(n,): 1 for n in range(PAGES)}
    assert pages_sent.value == PAGES


@pytest.mark.parametrize("job", [page_cards, page_outcomes, pages_to_postings])
def test_card_extraction_uses_small_batches(spark, data_dir, pages_sent, job):
    assert to_multiset(job(spark, data_dir), "page_id") == {
        (n,): 1 for n in range(PAGES)
    }
    assert pages_sent.value == PAGES


def test_label_matching_uses_small_batches(pages_sent):
    form = "<fieldset><legend>Title</legend><label>Engineer</label></fieldset>"
    rows = [(n, "c1", form + make_page_html(n)) for n in range(PAGES)]
    pages_df = create_df(
        rows, "page_id bigint, candidate_id string, html string"
    ).coalesce(1)
    filters_schema = "candidate_id string, title_filters array<string>, job_type_filters array<string>"
    matches_df = find_matching_labels(
        pages_df, create_df([("c1", ["engineer"], [])], filters_schema)
    )
    assert to_multiset(matches_df, "page_id", "label") == {
        (n, "Engineer"): 1 for n in range(PAGES)
    }
    assert pages_sent.value == PAGES
