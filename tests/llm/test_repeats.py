"""The column-wise suffix array matches a naive sort; repeat removal matches counting all windows."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from jobsieve.llm.collection_bwt import iter_sorted_suffixes
from jobsieve.llm.repeats import remove_repeats, repeat_removal_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    create_empty_documents,
    generate_text,
)
from tests.support import to_multiset, create_df, collect_records


def remove_repeats_reference(texts: list[str | None], window: int) -> list[dict]:
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[n : n + window]) for n in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(key for keys in window_hashes for key in keys)
    results = []
    for data, keys in zip(encoded, window_hashes):
        repeat_mask = np.zeros(len(data), bool)
        for start in (n for n, key in enumerate(keys) if counts[key] > 1):
            repeat_mask[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        removed_spans = [
            {"start": start, "stop": stop} for start, stop in spans.tolist()
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        results.append(
            {"n_bytes": len(data), "removed": removed_spans, "kept": retained_bytes}
        )
    return results


@pytest.mark.parametrize("chunk_rows", [1, 7, 1 << 16])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00abcdefgh\xfe"])
def test_suffix_array_bwt_and_lcp_match_naive_sort(tmp_path, alphabet, chunk_rows):
    rng = Random(1)
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(16)]
    text = b"".join(b"\xff" + string for string in strings)
    suffixes = sorted(
        (text[n:].partition(b"\xff")[0], n) for n in range(1, len(text) + 1)
    )
    expected = [
        (offset, len(commonprefix([suffix, prev_suffix])), text[offset - 1])
        for (suffix, offset), (prev_suffix, _) in zip(suffixes, [(b"", 0), *suffixes])
    ]
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    chunks = iter_sorted_suffixes(np.frombuffer(text, np.uint8), filesystem, chunk_rows)
    assert [row for chunk in chunks for row in chunk.tolist()] == expected
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("window, max_rivals", [(400, 512), (50, 2)])
def test_repeat_removal_matches_brute_force(window, max_rivals):
    rng = Random(2)
    passage = generate_text(rng, 90, "south")
    original = generate_text(rng, 900, "east")
    exact = generate_text(rng, 200)[:window]
    short = generate_text(rng, 200)[: window - 1]
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        f"<{exact}>",
        f"({exact})",
        f"<{short}>",
        f"({short})",
    ]
    texts += [
        "b" * window,
        "c" * (window + 1),
        "né " * 30_000,
        f"{generate_text(rng, 30_000)}{passage}",
    ]
    texts += [
        exact[::-1][:20],
        exact[::-1][20:],
        exact[::-1],
        generate_text(rng, 99) * 2,
    ]
    texts += [apply_random_edits(rng, original, n_edits) for n_edits in range(1, 12)]
    texts += [
        generate_text(rng, n % 30) + passage + generate_text(rng, n % 17)
        for n in range(40)
    ]
    actual = collect_by_id(
        remove_repeats(documents(texts), window, max_rivals=max_rivals)
    )
    expected = remove_repeats_reference(texts, window)
    assert actual == {n: {"doc_id": n} | row for n, row in enumerate(expected)}


def test_handles_duplicate_rows_and_empty_input():
    docs = create_df(
        [(1, generate_text(Random(3), 99))] * 2 + [(2, "short")] * 2,
        "doc_id bigint, text string",
    )
    assert to_multiset(remove_repeats(docs), "doc_id", "kept") == {
        (1, b""): 2,
        (2, b"short"): 2,
    }
    assert not collect_records(remove_repeats(create_empty_documents()))


def test_min_repeat_length_is_measured_in_bytes_not_words(spark, tmp_path):
    # The passages are synthetic. Each is padded to the same length with a different digit.
    rng = Random(4)
    long, short, unique = (generate_text(rng, 200)[:size] for size in (400, 399, 400))
    assert len(short.split()) > 55
    passages = [long, long, short, short, unique]
    texts = [passage.center(500, str(n)) for n, passage in enumerate(passages)]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(repeat_removal_report(spark, tmp_path))
    assert [actual[n]["n_removed"] for n in sorted(actual)] == [400, 400, 0, 0, 0]
    for n, text in enumerate(texts):
        assert actual[n]["n_bytes"] == 500
        assert (
            actual[n]["kept_sha256"]
            == sha256(text.replace(long, "").encode()).hexdigest()
        )


def test_report_matches_reference_on_sample_documents(spark, samples):
    docs = collect_records(
        spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    )
    actual = collect_by_id(repeat_removal_report(spark, samples / "sf0.001"))
    for doc, row in zip(
        docs, remove_repeats_reference([doc["text"] for doc in docs], 400)
    ):
        assert actual.pop(doc["doc_id"]) == {
            "doc_id": doc["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
    assert not actual
