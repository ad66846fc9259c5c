"""Scores from the Bloom filter match those from exact counts."""

import re
from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import udf

from jobsieve.llm import frequency_filter, ngrams, scoring
from jobsieve.llm.frequency_filter import FrequencyFilter, build_shard, quantise_counts
from jobsieve.llm.ngrams import count_ngrams
from jobsieve.llm.scoring import language_model_scores, score_documents
from jobsieve.session import configured
from jobsieve.workspace import scratch_scope
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_empty_documents,
    generate_text,
    scratch_bytes,
)
from tests.support import to_multiset, create_df, collect_records


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


class ReferenceTrigramModel:
    """Reference implementation of the trigram model, backed by a dictionary of exact counts."""

    def __init__(self, texts: list[str | None]):
        self.counts = Counter(
            gram
            for text in texts
            for token_grams in self.grams(text)
            for gram in token_grams
        )
        unigram_counts = [
            count for gram, count in self.counts.items() if len(gram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def grams(self, text: str | None) -> list[list[tuple]]:
        padded = (b"", *tokenize(text))
        stops = range(2, len(padded) + 1)
        return [
            [padded[stop - n : stop] for n in range(1, min(3, stop) + 1)]
            for stop in stops
        ]

    def quantised(self, gram: tuple) -> float:
        count = self.counts[gram]
        return 0.75 * 2 ** count.bit_length() - 0.5 if count > 0 else 0

    def score(self, text: str | None) -> dict:
        score = 0
        for unigram, *higher_order_grams in self.grams(text):
            probability = (self.quantised(unigram) + 0.1) / self.total
            for gram in higher_order_grams:
                if context_count := self.quantised(gram[:-1]):
                    probability = (
                        0.75 * probability + 0.25 * self.quantised(gram) / context_count
                    )
            score += log10(probability)
        counts = [self.counts[token,] for token in tokenize(text)]
        return {
            "n_tokens": len(counts),
            "n_known": sum(count > 0 for count in counts),
            "base_score": sum(log10((count + 0.1) / self.total) for count in counts),
            "score": score,
        }


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(1.5, 40_000) - 1
    levels = FrequencyFilter.of([build_shard(keys.astype(np.uint32), counts)]).levels(
        keys
    )
    assert (levels >= quantise_counts(counts)).all()
    assert np.mean(levels > quantise_counts(counts)) < 0.02
    assert np.mean(levels > quantise_counts(counts) + 1) < 0.001


def test_filter_handles_max_count_empty_shard_and_level_caps():
    keys = np.array([7, 7, 7, 1 << 63], np.uint64)
    shards = [
        build_shard(np.array([7], np.uint32), np.array([1 << 62])),
        np.zeros(0, np.uint64),
    ]
    levels = FrequencyFilter.of(shards).levels(keys, np.array([63, 5, 0, 63]))
    assert levels.tolist() == [63, 5, 0, 0]


def test_broadcast_and_shuffle_scores_match_reference_model(monkeypatch):
    # Oversize the filter so that lookups return no false positives.
    monkeypatch.setattr(frequency_filter, "BITS_PER_EVENT", 4096)
    rng = Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n_words) for n_words in range(90)),
    ]
    train_texts += train_texts[-9:]
    texts = [
        *train_texts,
        "KA\x0cri unseen",
        generate_text(rng, 9, "south"),
        generate_text(rng, 30_000),
    ]
    counts = count_ngrams(documents(train_texts))
    model = ReferenceTrigramModel(train_texts)
    expected = {
        n: pytest.approx({"doc_id": n} | model.score(text))
        for n, text in enumerate(texts)
    }
    assert counts.total_tokens == model.tokens
    for limit in (1 << 30, 4096):
        scores = score_documents(documents(texts), counts, max_broadcast_bytes=limit)
        assert collect_by_id(scores) == expected


def test_singleton_ngrams_contribute_to_score():
    docs = documents(["one two three"])
    # Each of the four tokens is the only observed continuation of its context.
    bigram_prob = 0.75 * 1.1 / 4.5 + 0.25
    trigram_prob = 0.75 * bigram_prob + 0.25
    (actual,) = collect_records(score_documents(docs, count_ngrams(docs)))
    assert actual["score"] == pytest.approx(log10(bigram_prob * trigram_prob**3))


def test_partial_aggregation_over_wider_ranges_preserves_counts(monkeypatch):
    rng = Random(3)
    docs = documents(
        [*EDGE_CASE_TEXTS, "so so " * 500, *(generate_text(rng, 60) for _ in range(40))]
    )
    monkeypatch.setattr(ngrams, "BYTES_AT_ONCE", 1000)
    baseline = count_ngrams(docs)
    monkeypatch.setattr(ngrams, "MAX_RANGES", 3)
    monkeypatch.setattr(ngrams, "MAX_PARTIAL_COUNT", 7)
    assert baseline.shards > 3
    assert collect_by_id(count_ngrams(docs).table, "shard") == collect_by_id(
        baseline.table, "shard"
    )


def test_shard_lookups_can_span_multiple_arrow_batches(spark):
    rng = Random(4)
    docs = documents([f"so {generate_text(rng, 5)}" for _ in range(40)])
    counts = count_ngrams(docs)
    expected = {
        n: pytest.approx(row)
        for n, row in collect_by_id(score_documents(docs, counts)).items()
    }
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert (
            collect_by_id(score_documents(docs, counts, max_broadcast_bytes=0))
            == expected
        )


def test_large_filter_lookups_use_less_scratch_space_than_input_text(spark):
    rng = Random(5)
    texts = [generate_text(rng, 2000) for _ in range(60)]
    docs = documents(texts)
    counts = count_ngrams(docs)
    with scratch_scope(spark):
        scores = score_documents(
            docs, counts, max_broadcast_bytes=counts.filter_bytes - 1
        )
        assert len(collect_records(scores)) == len(texts)
        assert scratch_bytes(spark) < sum(map(len, texts))


@pytest.mark.parametrize("order", [1, 4])
def test_multi_pass_lookups_over_small_batches_preserve_scores(monkeypatch, order):
    rng = Random(6)
    docs = documents(
        [*EDGE_CASE_TEXTS, *(generate_text(rng, n_words) for n_words in range(90))]
    )
    counts = count_ngrams(docs, order)
    expected = collect_by_id(score_documents(docs, counts))
    monkeypatch.setattr(scoring, "BYTES_AT_ONCE", 200)
    assert collect_by_id(score_documents(docs, counts)) == expected


def get_shuffled_columns(df) -> set[str]:
    """Return the names of all columns shuffled in the DataFrame's physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", "".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def test_shuffles_lookup_messages_but_not_text_or_filter(spark, monkeypatch):
    rng = Random(7)
    shuffled_columns = set()
    original_store = scoring.store
    docs = documents(generate_text(rng, n_words) for n_words in range(90))
    counts = count_ngrams(docs)

    def store_spy(df, *args):
        shuffled_columns.update(get_shuffled_columns(df))
        return original_store(df, *args)

    monkeypatch.setattr(scoring, "store", store_spy)
    monkeypatch.setattr(scoring, "BYTES_AT_ONCE", 200)
    assert len(collect_records(score_documents(docs, counts))) == 90
    assert shuffled_columns & {"data", "text", "words"} == {"data"}
    assert not spark.catalog.listTables(pattern="jobsieve*")


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.shuffle.partitions": 5},
        {"spark.sql.adaptive.enabled": False},
        {"spark.sql.unionOutputPartitioning": False},
        {"spark.sql.sources.bucketing.enabled": False},
    ],
    ids=str,
)
def test_scores_are_independent_of_query_plan_and_partitioning(spark, settings):
    rng = Random(8)
    docs = documents(
        [*EDGE_CASE_TEXTS, *(generate_text(rng, n_words) for n_words in range(40))]
    )
    counts = count_ngrams(docs)
    expected = collect_by_id(score_documents(docs, counts))
    random_key_udf = udf(lambda: Random().randrange(99), "int").asNondeterministic()
    with configured(spark, settings):
        assert (
            collect_by_id(
                score_documents(docs.repartition(4, random_key_udf()), counts)
            )
            == expected
        )


def test_duplicate_id_across_batches_is_scored_on_longest_text(monkeypatch):
    rows = [
        (1, "a b"),
        (2, None),
        (1, "a b c"),
        (None, "a"),
        (2, ""),
        (1, None),
        (1, "a b c"),
    ]
    docs, longest_docs = (
        create_df(data, "doc_id bigint, text string") for data in (rows, rows[1:3])
    )
    counts = count_ngrams(docs)
    expected = collect_by_id(score_documents(longest_docs, counts))
    monkeypatch.setattr(scoring, "BYTES_AT_ONCE", 2)
    assert collect_by_id(score_documents(docs, counts)) == expected


def test_handles_duplicate_rows_empty_training_set_and_empty_input():
    docs = create_df([(1, "a b")] * 2, "doc_id bigint, text string")
    empty_docs = create_empty_documents()
    empty_counts = count_ngrams(empty_docs)
    assert count_ngrams(docs).total_tokens == 6
    scores = score_documents(docs, empty_counts)
    assert to_multiset(scores, *scores.columns) == {(1, 3, 0, 0.0, 0.0): 1}
    assert not collect_records(score_documents(empty_docs, empty_counts))


def test_model_outperforms_unigram_baseline_on_held_out_sample_documents(
    spark, samples
):
    docs = collect_by_id(
        spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    )
    held_out_ids = {n for n in docs if crc32(str(n).encode()) % 10 == 0}
    model = ReferenceTrigramModel(
        [row["text"] for n, row in docs.items() if n not in held_out_ids]
    )
    actual = collect_by_id(language_model_scores(spark, samples / "sf0.001"))
    for n, row in docs.items():
        expected = model.score(row["text"])
        assert actual[n]["score"] == pytest.approx(
            expected.pop("score"), rel=0.05, abs=5
        )
        expected |= {"held_out": n in held_out_ids, "train_tokens": model.tokens}
        assert {name: actual[n][name] for name in expected} == pytest.approx(expected)
    assert sum(actual[n]["score"] - actual[n]["base_score"] for n in held_out_ids) > 0
