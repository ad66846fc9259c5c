"""Line deduplication matches a brute-force comparison of all line pairs."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from jobsieve.llm.lines import find_duplicate_lines, remove_lines
from jobsieve.llm.minhash import MinHash
from jobsieve.llm.tasks import map_groups
from jobsieve.workspace import scratch_scope
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    create_empty_documents,
    generate_text,
    scratch_bytes,
    find_connected_components,
)
from tests.support import to_multiset, create_df, collect_records


def shingles(line: str) -> set[str]:
    return {line[n : n + 5] for n in range(max(1, len(line) - 4))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("words, edits", [(9, 1), (60, 10), (400, 45)])
def test_lsh_bands_match_pairs_just_above_threshold(words, edits):
    rng = Random(words)
    lines = (generate_text(rng, words, "east") for _ in range(900))
    pairs = [(line, apply_random_edits(rng, line, edits)) for line in lines]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.85]
    left, right = (MinHash().band_keys(pa.array(lines)) for lines in zip(*pairs))
    assert len(pairs) > 100
    assert np.mean((left == right).any(axis=1)) >= 0.985
    assert np.mean((left[1:] == right[:-1]).any(axis=1)) < 0.1


@pytest.mark.parametrize("share_size", [128, 3])
def test_line_deduplication_matches_brute_force(share_size):
    rng = Random(1)
    pool = [generate_text(rng, n_words) for n_words in (6, 12, 25, 25, 60, 3000)]
    for _ in range(130):
        pool.append(
            apply_random_edits(rng, rng.choice(pool[:5] + pool[6:]), rng.randint(1, 5))
        )
    pool += ["", " ", "ok", "ok.", "OK", pool[5] + "!"]
    texts = [*EDGE_CASE_TEXTS, "\n".join(pool[::-3])]
    texts += ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(70)]
    doc_lines = [(text or "").split("\n") for text in texts]
    shingle_sets = {
        line: shingles(line)
        for lines in doc_lines
        for line in lines
        if line.strip(" \r")
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    components = find_connected_components(shingle_sets, edges)
    seen = set()
    expected = []
    for text, lines in zip(texts, doc_lines):
        retained_lines = []
        for line in lines:
            if line not in shingle_sets or components[line] not in seen:
                retained_lines.append(line)
                seen.add(components.get(line))
        expected.append(text and "\n".join(retained_lines))
    assert 20 < len(seen) < len(shingle_sets) - 20

    # With this many short bands, the probability of missing a pair is below one in a million.
    docs = documents(texts)
    minhash = MinHash(bands=32, rows=4)
    result = remove_lines(docs, find_duplicate_lines(docs, minhash, share_size))
    assert result.columns == docs.columns
    assert {n: row["text"] for n, row in collect_by_id(result).items()} == dict(
        enumerate(expected)
    )


def test_shuffles_band_keys_in_multiple_passes_without_storing_text(spark, monkeypatch):
    rng, keys_per_pass = Random(2), []
    originals = [generate_text(rng, 400, "east") for _ in range(200)]
    texts = originals + [apply_random_edits(rng, text, 1) + "!" for text in originals]

    def map_groups_spy(df, key, *args):
        if key == "shard":
            keys_per_pass.append(df.agg(F.sum(length("tags"))).first()[0] // 4)
        return map_groups(df, key, *args)

    monkeypatch.setattr("jobsieve.llm.lines.map_groups", map_groups_spy)
    monkeypatch.setattr("jobsieve.llm.lines.BAND_KEYS_PER_SHARD", 16)
    with scratch_scope(spark):
        actual = collect_by_id(find_duplicate_lines(documents(texts)))
        assert scratch_bytes(spark) < sum(map(len, texts)) / 4
    assert actual == {n: {"doc_id": n, "removed": [0]} for n in range(200, 400)}
    assert sum(keys_per_pass) == len(texts) * MinHash().bands
    assert max(keys_per_pass) < 0.6 * sum(keys_per_pass)


def test_similarity_threshold_is_inclusive():
    minhash = MinHash()
    shingle_sets = [
        minhash.shingle_set(text) for text in ("abcdefgh", "abcdefghi", "abcdefg")
    ]
    assert np.transpose(minhash.similar_pairs(shingle_sets)).tolist() == [[0, 1]]
    assert np.transpose(minhash.similar_pairs(shingle_sets[:2])).tolist() == [[0, 1]]


def test_handles_duplicate_rows_emptied_documents_and_large_line_counts():
    rows = [(1, "a\nb\na", 5)] * 2 + [
        (2, "b\n\na", 4),
        (3, None, None),
        (4, "c\n" * 99_999, 0),
    ]
    docs = create_df(rows, "doc_id bigint, text string, n_chars bigint")
    result = remove_lines(docs, find_duplicate_lines(docs), drop_emptied=True)
    assert to_multiset(result, *docs.columns) == {
        (1, "a\nb", 3): 2,
        (3, None, None): 1,
        (4, "c\n", 2): 1,
    }


def test_handles_empty_input():
    assert not collect_records(
        remove_lines(
            create_empty_documents(), find_duplicate_lines(create_empty_documents())
        )
    )
