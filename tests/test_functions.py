"""Test column functions on edge cases and against Python equivalents on random strings."""

import re
from datetime import datetime
from random import Random
from urllib.parse import quote, unquote, unquote_plus

import pytest
from pyspark.sql.functions import array, col, lit

from jobsieve.functions import cards, places, text, times, urls, words
from jobsieve.session import configured
from jobsieve.settings import ATS_DOMAINS, BOARD_DOMAIN
from tests.support import evaluate


def assert_evaluates_to(expression, schema: str, cases: dict):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert dict(zip(cases, evaluate(expression, rows, schema))) == cases


def generate_random_texts(
    tokens: list[str], count: int, max_tokens: int, seed: int = 0
) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


def test_strip_removes_only_unicode_whitespace():
    cases = {"\xa0\t a b　\n": "a b", "​a": "​a", "\x85": "", None: None}
    assert_evaluates_to(text.strip("s"), "s string", cases)


def test_split_comma_separated_trims_and_drops_empty_items():
    assert_evaluates_to(
        text.split_comma_separated("s"),
        "s string",
        {"a, ,b ,": ["a", "b"], "": [], None: []},
    )


def test_whole_word_search_matches_python_regex():
    tokens = [
        "a",
        "A",
        "i",
        "é",
        "É",
        "7",
        "_",
        " ",
        " ",
        ".",
        "+",
        "\n",
        "𝐀",
        "ς",
        "Σ",
        "\\E",
    ]
    phrase_pairs = list(
        zip(
            generate_random_texts(tokens, 4000, 2, seed=1),
            generate_random_texts(tokens, 4000, 3, 2),
        )
    )
    cases = list(zip(generate_random_texts(tokens, 4000, 12), phrase_pairs))

    def find_first_match(line: str, phrases: tuple[str, ...]) -> str | None:
        line = line.replace("\n", " ")
        return next(
            (p for p in phrases if re.search(rf"(?i)\b{re.escape(p)}\b", line)), None
        )

    match_col = words.find_first_whole_word("line", words.prepare_phrases("phrases"))
    expected = [find_first_match(*case) for case in cases]
    assert evaluate(match_col, cases, "line string, phrases array<string>") == expected
    assert len(set(expected)) > 20


def test_substring_search_matches_inside_words_and_across_lines():
    cases = {
        "Israel office": "Sr",
        "NIGHT\nshift": "night Shift",
        "day": None,
        None: None,
    }
    assert_evaluates_to(
        words.find_first_substring("s", lit(["Sr", "night Shift"])), "s string", cases
    )


def test_percent_decode_matches_standard_library():
    tokens = "% %2 %25 %2B + a é %C3 %A9 %ED %A0 %F0 %9F %80".split()
    encoded = generate_random_texts(tokens, 3000, 6)
    decoded = evaluate(urls.percent_decode(col("s")), zip(encoded), "s string")
    assert decoded == [unquote(value) for value in encoded]


def test_nested_redirects_are_unwrapped_to_any_depth():
    def unwrap_redirects(link: str) -> dict:
        for hops in range(len(link) + 1):
            query_params = link.partition("#")[0].partition("?")[2].split("&")
            targets = [
                param[4:]
                for param in query_params
                if param.startswith("url=") and param[4:]
            ]
            if not targets:
                return {"final_url": link, "hops": hops}
            link = unquote_plus(targets[0])

    links = ["https://end.example/a b"]
    for _ in range(40):
        links.append(f"https://t.example/?url={quote(links[-1], safe='')}")
    links += generate_random_texts(
        ["?url=", "&url=", "%3Furl%3D", "%", "#", "%23", "a", "+"], 1000, 8
    )
    actual = evaluate(urls.unwrap_nested_redirects("s"), zip(links), "s string")
    assert actual == [unwrap_redirects(link) for link in links]


def test_only_board_redirects_are_unwrapped_and_double_decoded():
    redirect = "https://www.jobboard.example/redir/redirect"
    cases = {
        f"{redirect}?url=https%3A%2F%2Fx.example%2Fa%2520b%2Bc+d": "https://x.example/a b+c d",
        f"{redirect}?url=%zz%FF": "%zz�",
        f"{redirect}?url=": f"{redirect}?url=",
        "https://x.example/?url=y": "https://x.example/?url=y",
    }
    assert_evaluates_to(urls.unwrap_board_redirect(col("s")), "s string", cases)


def test_classifies_apply_urls():
    cases = {
        ("https://x.example", True): "Easy Apply",
        (None, None): "Unknown",
        ("https://Jobs.HireDesk.example/x", False): "ATS",
        ("https://x.example/hiredesk.example", False): "Company Website",
        ("https://www.jobboard.example/feed", False): "Board Login Required",
        ("hiredesk.example", False): "Company Website",
    }
    assert_evaluates_to(
        urls.classify_apply_url("link", "easy"), "link string, easy boolean", cases
    )


def test_board_and_ats_domains_are_configurable(spark):
    with configured(
        spark, {BOARD_DOMAIN.key: "other.test", ATS_DOMAINS.key: "a.test, b.test"}
    ):
        url_type_col = urls.classify_apply_url("link", lit(False))
    cases = {"//b.test": "ATS", "//other.test": "Board Login Required"}
    assert_evaluates_to(url_type_col, "link string", cases)


def test_builds_search_url_with_all_options():
    url_col = urls.build_search_url(
        *map(lit, ("A I", "560001", "r86400", 5)),
        start=25,
        experience_levels=[2, 3],
        title_ids=col("s"),
    )
    (actual,) = evaluate(url_col, [("9",)], "s string")
    assert (
        "keywords=%22A%20I%22&location=560001, India&f_TPR=r86400&start=25&f_E=2,3&"
        in actual
    )
    assert actual.endswith("&refresh=true&f_T=9")


def test_job_id_falls_back_to_first_link_with_an_id():
    cases = {
        ("042", ("/view/7",)): ["042", "attribute"],
        ("42 ", ("/a-b-123?z=1", "/view/77")): ["123", "suffix"],
        (None, (None, "/x-1?currentJobId=9")): ["9", "parameter"],
        ("", ("?currentJobId=9&/view/a/view/8",)): ["8", "view"],
        ("٤٢", ("/about", "/a?b-1")): [None, None],
        (None, None): [None, None],
    }
    id_and_source_col = array(cards.job_id(), cards.found_by())
    assert_evaluates_to(id_and_source_col, "attr_id string, hrefs array<string>", cases)


def test_third_line_is_location_unless_it_resembles_posting_age():
    cases = {
        ("Dev\nEasy Apply\nAcme\nAustin, TX", None, "10001"): "austin, tx",
        ("Dev\nAcme\nChicago, IL", None, "10001"): "10001",
        ("Dev\nAcme\nAustin, TX", "", "10001"): "",
        ("Dev\nAcme\nAustin, TX", "Unknown\nmore", "10001"): "austin, tx",
    }
    schema = "card_text string, location_text string, search_location string"
    assert_evaluates_to(cards.location(cards.extract_content_lines()), schema, cases)


def test_postal_code_requires_word_boundaries():
    cases = {
        "TX 78701-1": "78701",
        "1234567 560001": "560001",
        "é12345": None,
        "𝐀12345": None,
    }
    assert_evaluates_to(places.extract_postal_code("s"), "s string", cases)


@pytest.mark.parametrize(
    ("whole_words", "country"), [(False, "India"), (True, "Canada")]
)
def test_indianapolis_matches_india_unless_whole_words_is_enabled(whole_words, country):
    basis_col = places.infer_country_basis(lit(""), col("s"), whole_words)
    cases = {"Indianapolis, IN": country, "Pune, India": "India", "Remote": "USA"}
    assert_evaluates_to(
        places.resolve_published_country(basis_col, default="Canada"), "s string", cases
    )


def test_add_periods_clamps_to_month_end_and_returns_null_on_overflow():
    cases = {
        ("monthly", 2): datetime(2025, 2, 28),
        ("monthly", 12): datetime(2025, 12, 31),
        ("weekly", -1): datetime(2024, 12, 24),
        ("Weekly", None): datetime(2025, 1, 1),
        ("monthly", 100_000): None,
        ("weekly", 2**31 - 1): None,
    }
    timestamp_col = times.add_periods(datetime(2024, 12, 31), "frequency", "count")
    assert_evaluates_to(timestamp_col, "frequency string, count int", cases)


def test_timestamps_are_not_shifted_in_dst_gap(spark):
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        formatted_col = times.format_compact_timestamp(
            times.truncate_to_hour(times.parse_timestamp("s"))
        )
        assert_evaluates_to(
            formatted_col, "s string", {"2025-03-09 02:30:00.5": "20250309_020000"}
        )
