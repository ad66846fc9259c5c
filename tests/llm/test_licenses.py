"""Tests for TF-IDF cosine license matching and directory inheritance. All files are synthetic."""

from collections import Counter
from itertools import pairwise
from math import hypot, log
from random import Random
from textwrap import fill, indent

import pytest

from jobsieve.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from jobsieve.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import to_multiset, create_df, collect_records

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"


def make_source_with_header(text: str) -> str:
    return indent(fill(" ".join(text.split())), "# ") + "\nimport os\n"


def test_resolves_licenses_from_headers_license_files_and_inheritance():
    mit = f"Copyright (c) 2020 Nobody\n\n{TEMPLATES['MIT'][-1]}\n\n{'No warranty. ' * 200}"
    bsd = make_source_with_header(
        f"Copyright Nobody. All rights reserved. {TEMPLATES['BSD-3-Clause'][-1]}"
    )
    trailing_notice = "words " * 200_000 + "\nTHIS WORK IS LICENSED UNDER CC BY-NC 4.0."
    cases = [
        ("r", "LICENSE", mit, "MIT", "license_file", "LICENSE"),
        ("r", "a/b/c/deep.py", None, "MIT", "inherited", "LICENSE"),
        ("r", "a/own.py", bsd, "BSD-3-Clause", "header", "a/own.py"),
        ("r", "a/late.txt", trailing_notice, "CC-BY-NC-4.0", "header", "a/late.txt"),
        (
            "r",
            "a/id.c",
            "// SPDX-License-Identifier: GPL-2.0",
            "GPL-2.0",
            "header",
            "a/id.c",
        ),
        (
            "r",
            "a/license.py",
            "My driving license ran out.",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "r",
            "v/COPYING",
            TEMPLATES["LGPL-3.0"][-1],
            "LGPL-3.0",
            "license_file",
            "v/COPYING",
        ),
        ("r", "./v//w/x.c", "", "LGPL-3.0", "inherited", "v/COPYING"),
        ("r", "vw/x.c", "", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "v/u/License.md",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "v/u/License.md",
        ),
        ("r", "v/u/y.c", "", "NOASSERTION", "inherited", "v/u/License.md"),
        ("r", None, None, "MIT", "inherited", "LICENSE"),
        ("s", "a/b.py", "text", None, "none", None),
        ("s", "c", "All rights reserved.", RIGHTS_RESERVED, "header", "c"),
        (
            "s",
            "d",
            "All rights reserved.\nReleased under the ISC License.",
            "ISC",
            "header",
            "d",
        ),
        (
            None,
            "LICENSE-1",
            "Licensed under the MIT License",
            "MIT",
            "license_file",
            "LICENSE-1",
        ),
        (
            None,
            "LICENSE-2",
            "Licensed under the MIT License",
            "MIT",
            "license_file",
            "LICENSE-2",
        ),
        (None, "tied", "", "MIT", "inherited", "LICENSE-2"),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0])]
    files_df = create_df(
        [(n, *case[:3]) for n, case in indexed_cases] + [(None, "s", "LICENSE", mit)],
        FILES_SCHEMA,
    )
    result_df = scan_licenses(with_conflicting_columns(files_df))
    expected = Counter((n, *case[3:]) for n, case in indexed_cases)
    assert (
        to_multiset(result_df, "doc_id", "license", "origin", "license_path")
        == expected
    )


def test_scores_match_reference_cosine_similarity():
    templates = {
        "A": ["license to to use it"],
        "B": ["license to sell", "no license at all"],
    }
    notices = ["a license to use", "License to sell, to sell!", "no license", "license"]

    def count_terms(text: str) -> Counter:
        words = text.lower().replace(",", "").replace("!", "").split()
        return Counter([*words, *pairwise(words)])

    def compute_tfidf(text: str) -> dict:
        weights = {}
        for term, count in count_terms(text).items():
            doc_freq = sum(
                any(term in count_terms(t) for t in texts)
                for texts in templates.values()
            )
            weights[term] = (1 + log(count)) * (1 + log(3 / (1 + doc_freq)))
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    def cosine(a: str, b: str) -> float:
        return sum(
            weight * compute_tfidf(b).get(term, 0)
            for term, weight in compute_tfidf(a).items()
        )

    files_df = create_df(
        [(n, "r", str(n), notice) for n, notice in enumerate(notices)], FILES_SCHEMA
    )
    actual = collect_by_id(scan_licenses(files_df, templates, min_similarity=0))
    for n, notice in enumerate(notices):
        best_score, name = max(
            (cosine(notice, t), name) for name in templates for t in templates[name]
        )
        assert (actual[n]["similarity"], actual[n]["license"]) == (
            pytest.approx(best_score),
            name,
        )


def test_detects_license_from_name_only_notices():
    notices = {
        "Creative Commons Attribution-NonCommercial 4.0": "CC-BY-NC-4.0",
        "Distributed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Distributed under the GPLv3.": "GPL-3.0",
        "Text is available under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    }
    cases = [("LICENSE", "Licensed under the MIT License", "MIT", "license_file")]
    for n, (notice, name) in enumerate(notices.items()):
        cases += [
            (f"{n}.txt", f"Some words.\n{notice}", name, "header"),
            (f"{n}/LICENSE", notice, name, "license_file"),
            (f"{n}/below.txt", "", name, "inherited"),
        ]
    result_df = scan_licenses(
        create_df([(n, "r", *case[:2]) for n, case in enumerate(cases)], FILES_SCHEMA)
    )
    assert to_multiset(result_df, "path", "license", "origin") == {
        (case[0], *case[2:]): 1 for case in cases
    }


def test_pruning_keeps_all_passages_that_meet_threshold():
    rng, fragments = Random(1), []
    for words in [text.split() for texts in TEMPLATES.values() for text in texts]:
        fragments += [
            [word for word in words if len(word) <= max_len] for max_len in range(2, 9)
        ]
        fragments += [[word for word in words if rng.random() < 0.6] for _ in range(4)]
    files_df = create_df(
        [(n, "r", str(n), " ".join(words)) for n, words in enumerate(fragments)],
        FILES_SCHEMA,
    )
    unfiltered = collect_records(
        scan_licenses(files_df, min_similarity=0).filter("origin = 'header'")
    )
    for threshold in (0.5, 0.8):
        result_df = scan_licenses(files_df, min_similarity=threshold).filter(
            "origin = 'header'"
        )
        assert collect_by_id(result_df) == {
            r["doc_id"]: r for r in unfiltered if r["similarity"] >= threshold
        }


def test_handles_empty_input():
    assert not collect_records(scan_licenses(create_df([], FILES_SCHEMA)))
