"""Tests for character n-gram probabilities and for language identification and rejection."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from jobsieve.llm.kneser_ney import (
    ALPHABET_SIZE,
    NgramQueries,
    extract_character_ngrams,
    estimate_levels,
)
from jobsieve.llm.language import identify_languages, language_predictions
from tests.llm.corpus import (
    collect_by_id,
    create_empty_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, collect_records

SCHEMA = "doc_id bigint, text string, lang string"


def compute_probabilities(text: str, order: int, ngrams: np.ndarray) -> np.ndarray:
    observed = extract_character_ngrams(pa.array([text]), order)
    return 2 ** -NgramQueries(ngrams).bits(
        estimate_levels(observed.distinct, np.bincount(observed.occurrences))
    )


@pytest.mark.parametrize("context", ["kar", "   ", "xka", "xyz"])
def test_probabilities_sum_to_one_for_any_context(context):
    ngrams = np.array(
        [[*map(ord, context), code_point] for code_point in range(ALPHABET_SIZE)]
    )
    assert compute_probabilities(
        generate_text(Random(1), 300), 4, ngrams
    ).sum() == pytest.approx(1)


def test_probability_matches_hand_computed_value():
    # Bigrams: "ab" twice, " a", "ba" and "b " once, so the discount is 3 / (3 + 2).
    # Continuation counts: 2 for "a", 1 for "b" and " ", so the unigram discount is 2 / (2 + 2).
    unigram_prob = (1 - 0.5) / 4 + 0.5 * 3 / 4 / ALPHABET_SIZE
    expected = (2 - 0.6) / 2 + 0.6 * 1 / 2 * unigram_prob
    assert compute_probabilities(
        "Abab!", 2, np.array([[ord("a"), ord("b")]])
    ) == pytest.approx([expected])


def test_identifies_known_languages_and_rejects_unknown_language():
    rng = Random(2)
    labels = ["north", "south"] * 150
    rows = [
        (n, generate_text(rng, rng.randint(3, 150), lang), lang)
        for n, lang in enumerate(labels)
    ]
    rows += [
        (1000 + n, generate_text(rng, 3 + n, lang), None)
        for n, lang in enumerate(labels[:100])
    ]
    rows += [(2000 + n, generate_text(rng, 20 + n, "east"), None) for n in range(20)]
    rows += [(3000, generate_text(rng, 400_000), None), (None, "no id", "north")]
    rows += [(4000 + n, text, "mute") for n, text in enumerate([None, "", "12 %", "́"])]
    docs_df = with_conflicting_columns(create_df(rows, SCHEMA))
    actual = collect_by_id(identify_languages(docs_df, sample_bytes=60_000))

    def get_prediction(doc_id: int) -> tuple:
        return actual[doc_id]["lang_pred"], actual[doc_id]["rejected"]

    assert len(actual) == len(rows) - 1
    assert [get_prediction(1000 + n) for n in range(100)] == [
        (lang, False) for lang in labels[:100]
    ]
    assert all(
        get_prediction(2000 + n) in {("north", True), ("south", True)}
        for n in range(20)
    )
    assert get_prediction(3000) == ("north", False)
    assert {(*get_prediction(n), actual[n]["score"]) for n in range(4000, 4004)} == {
        ("und", True, 0)
    }
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def generate_cyrillic_text(rng: Random) -> str:
    """Generate synthetic text from random Cyrillic letters."""
    words = (rng.choices(range(0x430, 0x450), k=rng.randint(2, 9)) for _ in range(40))
    return " ".join("".join(map(chr, word)) for word in words)


@pytest.mark.parametrize(
    "common, rare", [(150, 1), (150, 3), (150, 30), (150, 50), (0, 3)]
)
def test_rare_language_rejects_only_out_of_distribution_texts(common, rare):
    rng = Random(3)
    labels = ["north", "south"] * common + ["east"] * rare
    rows = [(n, generate_text(rng, 60, lang), lang) for n, lang in enumerate(labels)]
    rows += [(1000 + n, generate_text(rng, 10 + n, "east"), None) for n in range(100)]
    rows += [(2000 + n, generate_cyrillic_text(rng), None) for n in range(100)]
    # Synthetic gibberish drawn from the rare language's alphabet.
    rows += [
        (2100 + n, "".join(rng.choices("ügvpfzcdh ", k=400)), None) for n in range(10)
    ]
    rejected_df = identify_languages(create_df(rows, SCHEMA)).filter("rejected")
    assert sorted(collect_by_id(rejected_df)) == list(range(2000, 2110))


def test_model_trained_on_one_word_rejects_different_script():
    docs_df = create_df(
        [(1, "word", "a"), (2, "x", "b"), (3, generate_cyrillic_text(Random(4)), None)],
        SCHEMA,
    )
    assert list(collect_by_id(identify_languages(docs_df).filter("rejected"))) == [3]


def test_breaks_ties_alphabetically_even_with_duplicate_rows():
    docs_df = create_df([(1, "same", "b"), (1, "same", "b"), (2, "same", "a")], SCHEMA)
    assert to_multiset(
        identify_languages(docs_df), "lang_pred", "score", "rejected"
    ) == {("a", 0.5, False): 3}


def test_handles_unlabeled_and_empty_input():
    result_df = identify_languages(
        create_df([(1, "word", None), (2, "1", None)], SCHEMA)
    )
    predictions = to_multiset(result_df, "doc_id", "lang_pred", "rejected")
    assert predictions == {(1, "und", False): 1, (2, "und", True): 1}
    assert not collect_records(identify_languages(create_empty_documents()))


def test_held_out_accuracy_on_sample_documents(spark, samples):
    docs = collect_by_id(
        spark.read.parquet(str(samples / "sf0.01" / "documents.parquet"))
    )
    held_out = collect_records(
        language_predictions(spark, samples / "sf0.01").filter("held_out")
    )
    assert len(held_out) > len(docs) / 5
    assert (
        np.mean([row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in held_out]) <= 0.01
