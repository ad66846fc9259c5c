"""SimHash groups match a brute-force comparison of all pairs of reference fingerprints."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from jobsieve.llm import simhash
from jobsieve.llm.simhash import (
    to_bit_planes,
    find_lanes_within_radius,
    find_simhash_duplicates,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    create_empty_documents,
    generate_text,
    find_connected_components,
)
from tests.support import to_multiset, create_df, collect_records


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_counters_match_hamming_distance(radius):
    bit_flips = np.random.default_rng(radius).random((128, 64)) < (radius + 1) / 128
    fingerprints = (
        np.packbits(bit_flips, axis=1).view(np.int64).ravel() ^ -0x123456789ABCDEF
    )
    queries = np.repeat(fingerprints, 2)
    blocks = np.tile([0, 1], 128)
    all_lanes = ~np.zeros(256, np.uint64)
    hits, lanes = find_lanes_within_radius(
        queries, to_bit_planes(fingerprints), blocks, all_lanes, radius
    )
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert np.array_equal(hits * 64 + lanes, np.flatnonzero(distances <= radius))


@pytest.mark.parametrize("tile_size, usual_bucket", [(2048, 256), (8, 1e-5)])
def test_duplicate_groups_match_brute_force(monkeypatch, tile_size, usual_bucket):
    monkeypatch.setattr(simhash, "USUAL_BUCKET", usual_bucket)
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "One\x0bTWO  É",
        "one two É",
        "a b c d e",
        generate_text(rng, 20_000),
    ]
    texts += [generate_text(rng, 300) for _ in range(4)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts[12:]), rng.randrange(3)))
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = find_connected_components(range(len(texts)), edges)
    assert 10 < len(set(expected.values())) < len(set(fingerprints)) - 30

    actual = collect_by_id(
        find_simhash_duplicates(documents(texts), tile_size=tile_size)
    )
    assert {n: row["fingerprint"] % 2**64 for n, row in actual.items()} == dict(
        enumerate(fingerprints)
    )
    assert {n: row["component_id"] for n, row in actual.items()} == expected
    assert {n for n, row in actual.items() if row["kept"]} == set(expected.values())


def test_handles_duplicate_rows_and_empty_input():
    docs = create_df([(2, "a b"), (2, "a b"), (3, "A b")], "doc_id bigint, text string")
    assert to_multiset(find_simhash_duplicates(docs), "doc_id", "component_id") == {
        (2, 2): 2,
        (3, 2): 1,
    }
    assert not collect_records(find_simhash_duplicates(create_empty_documents()))


def test_hex_fingerprints_match_reference_on_sample_documents(spark, samples):
    docs = collect_by_id(
        spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    )
    actual = collect_by_id(simhash_groups(spark, samples / "sf0.001"))
    expected = {
        n: f"{compute_reference_fingerprint(row['text']):016x}"
        for n, row in docs.items()
    }
    assert {n: row["fingerprint"] for n, row in actual.items()} == expected
