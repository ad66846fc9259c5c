"""Test q-gram filtering and seed extension against brute-force alignment of every pair."""

import re
from functools import cache
from random import Random

import numpy as np
import pytest

from jobsieve.llm import decontamination
from jobsieve.llm.decontamination import MatchRule, contamination_report, find_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    create_empty_documents,
    generate_text,
)
from tests.support import to_multiset, create_df, collect_records

ITEMS_SCHEMA = "item_id bigint, text string"


def normalised(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def find_matching_passages(item: str, text: str) -> list[tuple]:
    """Return (start, stop, edits) of each item passage in the text, using a DP table per start."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(item), len(text) + 1), np.int16)
    matches = []
    for stop, char in enumerate(item, 1):
        best = costs[:stop] + 1
        best[:, 1:] = np.minimum(
            best[:, 1:], costs[:stop, :-1] + (code_points != ord(char))
        )
        costs[:stop] = np.minimum.accumulate(best - offsets, axis=1) + offsets
        edits, lengths = costs[:stop].min(axis=1), stop - np.arange(stop)
        is_match = (lengths >= max(32, min(50, len(item)))) & (edits <= lengths // 10)
        matches += [
            (start, stop, int(edits[start]))
            for start in np.flatnonzero(is_match).tolist()
        ]
    return sorted(matches)


@cache
def stretches(item: str, text: str) -> list[tuple]:
    passages = find_matching_passages(item, text)
    merged = []
    for start, stop, edits in (passage for passage in passages if passage[2] <= 9):
        if merged and start <= merged[-1][1]:
            start, prev_stop, prev_edits = merged.pop()
            stop = max(stop, prev_stop)
            edits = min(edits, prev_edits)
        merged.append((start, stop, edits))
    assert bool(merged) == bool(passages)
    return merged


@pytest.mark.parametrize("block_chars, hits_at_once", [(1 << 20, 1 << 20), (400, 300)])
def test_passages_match_brute_force(monkeypatch, block_chars, hits_at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = Random(1)
    items = [generate_text(rng, num_words) for num_words in (8, 12, 19, 30, 50)] + [
        "ka " * 40
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        items[1].upper().replace(" ", ", "),
        items[2][:60],
        items[2][60:],
    ]
    for _ in range(90):
        edited = apply_random_edits(
            rng, item := rng.choice(items), rng.randrange(len(item) // 5)
        )
        prefix = generate_text(rng, rng.randrange(3) * 9)
        suffix = generate_text(rng, rng.randrange(2))
        texts.append(prefix + edited + suffix)
    # Add excerpts with synthetic errors.
    for _ in range(60):
        start = rng.randrange(len(item := rng.choice(items[2:5])) - 50)
        excerpt = item[start : start + rng.randint(45, 110)]
        texts.append(apply_random_edits(rng, excerpt, rng.randrange(12)))
    items += [None, "", "too short", items[3][:33], items[4][100:141]]

    expected = {}
    for item_id, item in enumerate(map(normalised, items)):
        for doc_id, text in enumerate(texts):
            for start, stop, edits in stretches(item, normalised(text)):
                expected[doc_id, item_id, start, stop - start, edits] = 1
    assert 80 < len({key[0] for key in expected}) < len(texts) - 21

    result_df = find_passages(
        documents(texts),
        create_df(enumerate(items), ITEMS_SCHEMA),
        block_chars=block_chars,
    )
    assert to_multiset(result_df, *result_df.columns) == expected


def test_finds_excerpts_at_every_offset():
    item = generate_text(Random(3), 60)
    spans = [
        (start, length) for length in (49, 50, 90, 128) for start in range(len(item))
    ]
    spans = [
        (start, n) for start, n in spans if len(item[start : start + n].strip()) == n
    ]
    docs_df = documents(item[start : start + length] for start, length in spans)
    result_df = find_passages(
        docs_df, create_df([(1, item)], ITEMS_SCHEMA), MatchRule(error_rate=0)
    )
    expected = {
        (n, start, length): 1 for n, (start, length) in enumerate(spans) if length >= 50
    }
    assert (
        to_multiset(result_df, "doc_id", "passage_start", "passage_chars") == expected
    )
    result_df = find_passages(docs_df, create_df([(1, item)], ITEMS_SCHEMA))
    assert to_multiset(result_df, "doc_id", "edits") == {
        (n, int(s[1] < 50)): 1 for n, s in enumerate(spans)
    }


def test_finds_item_with_missing_line():
    rng = Random(4)
    lines = [generate_text(rng, 10) for _ in range(3)]
    docs_df = documents(
        "\n".join(lines[:omitted] + lines[omitted + 1 :]) for omitted in range(3)
    )
    result_df = find_passages(docs_df, create_df([(1, "\n".join(lines))], ITEMS_SCHEMA))
    assert to_multiset(result_df, "doc_id", "edits") == {
        (0, 0): 1,
        (1, 0): 2,
        (2, 0): 1,
    }


def test_finds_match_at_end_of_long_text_and_deduplicates_results():
    rng = Random(2)
    item = generate_text(rng, 15, "south")
    docs_df = create_df(
        [(7, f"{generate_text(rng, 300_000)} {item} {item}")] * 2,
        "doc_id bigint, text string",
    )
    result_df = find_passages(
        docs_df, create_df([(1, item), (1, item), (None, item)], ITEMS_SCHEMA)
    )
    assert to_multiset(result_df, "doc_id", "item_id", "edits") == {
        (7, 1, 0): 1,
        (7, None, 0): 1,
    }


def test_returns_no_matches_when_either_input_is_empty():
    assert not collect_records(
        find_passages(documents(["some text " * 9]), create_df([], ITEMS_SCHEMA))
    )
    assert not collect_records(
        find_passages(
            create_empty_documents(), create_df([(1, "some text " * 9)], ITEMS_SCHEMA)
        )
    )


def test_rejects_rule_that_violates_qgram_lemma_bound():
    with pytest.raises(ValueError, match="no q-gram"):
        MatchRule(q=12)


def test_report_flags_sample_documents_containing_benchmark_items(spark, samples):
    data_dir = samples / "sf0.01"
    items = collect_records(spark.read.parquet(str(data_dir / "benchmark.parquet")))
    items = {item["item_id"]: normalised(item["text"]) for item in items}
    reports = collect_by_id(contamination_report(spark, data_dir))
    for row in collect_records(spark.read.parquet(str(data_dir / "documents.parquet"))):
        text, report = normalised(row["text"]), reports.pop(row["doc_id"])
        exact_matches = {n for n, item in items.items() if item in text}
        partial_matches = {
            n for n, item in items.items() if item[:30] in text or item[-30:] in text
        }
        assert exact_matches <= set(report["item_ids"]) <= partial_matches
        assert report["contaminated"] == bool(report["item_ids"])
    assert not reports
