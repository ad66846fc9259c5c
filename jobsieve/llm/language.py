"""Language identification using the cross-entropy of one character model per language.

The models are fitted on a bounded sample of the labelled documents and broadcast. Each text is then
scored in full, without a shuffle. Labelled documents outside the sample calibrate the rejection
threshold by estimating how much each language's cross-entropy varies at a given text length.
Languages with too few held-out documents are calibrated by cross-validation within their sample.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from jobsieve.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges
from jobsieve.llm.kneser_ney import (
    ALPHABET_SIZE,
    NgramBatch,
    Level,
    NgramQueries,
    extract_character_ngrams,
    estimate_levels,
)
from jobsieve.llm.tables import assign_fold, read_documents, store, texts
from jobsieve.llm.tasks import (
    Batches,
    limit_batch_bytes,
    broadcast,
    map_batches,
    numbers,
)

UNDETERMINED = "und"
BYTES_AT_ONCE = 1 << 19
# More distinct labels than this suggests that the wrong label column was passed.
MAX_LANGUAGES = 10_000
# Fraction of each language held out for calibration, provided it yields enough documents.
CALIBRATION_FRACTION = 0.2
MIN_CALIBRATION_DOCS = 10
NUM_FOLDS = 10
# Beyond about this many characters, topic affects cross-entropy more than sampling noise does.
VARIANCE_SATURATION_LENGTH = 500
# Minimum margin, so a few foreign names can't trigger rejection in a low-variance language.
MIN_EXCESS_BITS = 1.0
# Surprisal of a character under a uniform distribution. Unseen characters score higher.
UNIFORM_ENTROPY_BITS = np.log2(ALPHABET_SIZE)

_LEVELS_SCHEMA = (
    "lang string, size int, mean double, variance double, "
    "grams binary, masses binary, contexts binary, backoffs binary"
)
_LEVEL_DTYPES = (np.uint64, np.float32, np.uint64, np.float32)


class LanguageModel(NamedTuple):
    """A language's ``levels``, and the cross-validated mean and variance of its cross-entropy."""

    levels: list[Level]
    mean: float
    variance: float


def identify_languages(
    docs: DataFrame,
    label: Column | str = "lang",
    order: int = 4,
    sample_bytes: int = 8 << 20,
    false_rejection_rate: float = 0.01,
) -> DataFrame:
    """Train on the documents that have a ``label`` and predict the language of every text.

    Returns ``doc_id``; ``lang_pred``, the language with the lowest ``cross_entropy`` in bits per
    character; ``score``, its probability among the trained languages; and ``rejected``, true if the
    text is an outlier even for that language. By Cantelli's inequality, at most
    ``false_rejection_rate`` of a language's own texts are rejected, and usually far fewer. A
    language with too few documents to hold out gets its threshold by cross-validation. Because very
    small samples give very loose thresholds, such a language also rejects texts in which it
    predicts most characters no better than a uniform distribution.

    ``sample_bytes`` limits the training text, and therefore the model size. The budget is split
    equally among languages, and each gets at least one document.

    A text that is null or has no letters is `UNDETERMINED`, has score 0 and is rejected. If there
    are no labels, all texts are undetermined, but only null or letterless ones are rejected. Ties
    go to the first language by name. Long texts are not truncated. Duplicate rows count once in
    training and get the same result, rows with a null ``doc_id`` are dropped, other columns are
    ignored, and empty input gives an empty result.
    """
    df = texts(docs, (col(label) if isinstance(label, str) else label).alias("lang"))
    df = df.withColumn("has_letter", col("text").rlike(r"\p{L}")).withColumns(
        {
            "lang": when(col("has_letter"), col("lang").cast("string")),
            "draw": shiftrightunsigned(xxhash64("text"), 11) / 2**53,
        }
    )
    fractions = _compute_sample_fractions(df, sample_bytes)
    fraction_map = create_map(
        *(lit(item) for entry in fractions.items() for item in entry)
    )
    is_sampled = col("draw") <= try_element_at(
        fraction_map.cast("map<string,double>"), "lang"
    )
    models = _fit_models(
        df.filter(is_sampled), order, sample_bytes // max(1, len(fractions))
    )
    expected_lang = when(~is_sampled, col("lang")).alias("expected")
    df = df.select("doc_id", "text", "has_letter", expected_lang)
    return _reject_outliers(store(_classify(df, models, order)), false_rejection_rate)


def _compute_sample_fractions(df: DataFrame, sample_bytes: int) -> dict[str, float]:
    """Return each language's sampling fraction, used as an inclusive upper bound on ``draw``."""
    by_language = df.filter(col("lang").isNotNull()).groupBy("lang")
    stats = by_language.agg(count("*"), F.sum(octet_length("text")), F.min("draw"))
    stats = stats.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    fractions = {}
    for language, num_docs, total_bytes, min_draw in stats:
        holdout_fraction = (
            CALIBRATION_FRACTION
            if num_docs * CALIBRATION_FRACTION >= MIN_CALIBRATION_DOCS
            else 0
        )
        fractions[language] = max(
            min_draw,
            min(1.0 - holdout_fraction, sample_bytes / len(stats) / total_bytes),
        )
    return fractions


def _fit_models(
    sample_df: DataFrame, order: int, max_bytes: int
) -> dict[str, LanguageModel]:
    def fit_language(table: pa.Table) -> pa.Table:
        sorted_batches = table.sort_by("draw").combine_chunks().to_batches()
        ngrams = extract_character_ngrams(
            next(limit_batch_bytes(sorted_batches, max_bytes))["text"], order
        )
        levels = estimate_levels(ngrams.distinct, np.bincount(ngrams.occurrences))
        arrays = {
            name: [values.astype(dtype).tobytes() for values in per_level]
            for name, dtype, per_level in zip(
                Level._fields, _LEVEL_DTYPES, zip(*levels)
            )
        }
        mean, variance = _cross_validate(ngrams)
        columns = {
            "lang": [table["lang"][0].as_py()] * order,
            "size": np.arange(order, dtype=np.int32),
            "mean": [mean] * order,
            "variance": [variance] * order,
        }
        return pa.table(columns | arrays)

    by_language = sample_df.select("lang", "draw", "text").distinct().groupBy("lang")
    level_rows = by_language.applyInArrow(fit_language, _LEVELS_SCHEMA).collect()
    models = {}
    for language, _, mean, variance, *arrays in sorted(level_rows):
        model = models.setdefault(language, LanguageModel([], mean, variance))
        model.levels.append(Level(*map(np.frombuffer, arrays, _LEVEL_DTYPES)))
    return models


def _cross_validate(ngrams: NgramBatch) -> tuple[float, float]:
    """Return the mean and variance of the texts' out-of-fold cross-entropy.

    With fewer than `NUM_FOLDS` texts, each is scored in segments. With a single text, folds are
    also assigned by segment.
    """
    text_ids = get_parent_indices(ngrams.per_text)
    segments_per_text = -(-NUM_FOLDS // len(ngrams.per_text))
    segment_ids = (
        text_ids * segments_per_text
        + concat_ranges(0, ngrams.per_text)
        * segments_per_text
        // ngrams.per_text[text_ids]
    )
    folds = (text_ids if len(ngrams.per_text) > 1 else segment_ids) % NUM_FOLDS
    queries = NgramQueries(ngrams.distinct)
    total_counts = np.bincount(ngrams.occurrences)
    bits = np.zeros(len(segment_ids))
    for fold in np.flatnonzero(np.bincount(folds)):
        held_out = np.flatnonzero(folds == fold)
        train_counts = total_counts - np.bincount(
            ngrams.occurrences[held_out], minlength=len(total_counts)
        )
        levels = estimate_levels(
            ngrams.distinct[train_counts > 0], train_counts[train_counts > 0]
        )
        bits[held_out] = queries.bits(levels)[ngrams.occurrences[held_out]]
    lengths = np.bincount(segment_ids)
    bits = np.bincount(segment_ids, bits)
    lengths, bits = lengths[lengths > 0], bits[lengths > 0]
    mean = np.average(bits / lengths, weights=_length_weight(lengths))
    return float(mean), float(
        np.mean(_length_weight(lengths) * (bits / lengths - mean) ** 2)
    )


def _length_weight(length):
    """Return the factor by which cross-entropy variance is reduced at this text length."""
    return length * VARIANCE_SATURATION_LENGTH / (length + VARIANCE_SATURATION_LENGTH)


def _classify(df: DataFrame, models: dict[str, LanguageModel], order: int) -> DataFrame:
    schema = (
        "doc_id bigint, expected string, has_letter boolean, "
        "lang_pred string, score double, cross_entropy double, length bigint, "
        "unforeseen bigint, sample_mean double, sample_variance double"
    )
    broadcast_models = broadcast(df.sparkSession, models)
    return map_batches(
        df, partial(_classify_batches, models=broadcast_models, order=order), schema
    )


def _classify_batches(batches: Batches, models, order: int) -> Iterator[tuple]:
    languages = pa.array([UNDETERMINED, *models.value])
    moments = np.array(
        [(0.0, 0.0), *((m.mean, m.variance) for m in models.value.values())]
    )
    for batch in limit_batch_bytes(batches, BYTES_AT_ONCE):
        ngrams = extract_character_ngrams(batch["text"], order)
        queries = NgramQueries(ngrams.distinct)
        has_ngrams = ngrams.per_text > 0
        starts = lengths_to_offsets(ngrams.per_text)[:-1][has_ngrams]
        bits = np.zeros((len(languages), batch.num_rows))
        high_surprisal_counts = np.zeros(bits.shape, np.int64)
        for model_bits, model_counts, model in zip(
            bits[1:], high_surprisal_counts[1:], models.value.values()
        ):
            surprisal = queries.bits(model.levels)
            model_bits[has_ngrams] = np.add.reduceat(
                surprisal.take(ngrams.occurrences), starts
            )
            is_high_surprisal = (surprisal >= UNIFORM_ENTROPY_BITS).take(
                ngrams.occurrences
            )
            model_counts[has_ngrams] = np.add.reduceat(
                is_high_surprisal, starts, dtype=np.int32
            )
        has_prediction = numbers(batch, "has_letter")[0] & bool(models.value)
        bits[0, has_prediction] = np.inf
        min_bits, best_indices = bits.min(axis=0), bits.argmin(axis=0)
        yield (
            *(batch[name] for name in ("doc_id", "expected", "has_letter")),
            languages.take(best_indices),
            has_prediction / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(min_bits / np.maximum(ngrams.per_text, 1), mask=~has_prediction),
            ngrams.per_text,
            high_surprisal_counts[best_indices, np.arange(batch.num_rows)],
            *(
                pa.array(moment[best_indices], mask=~has_prediction)
                for moment in moments.T
            ),
        )


def _reject_outliers(scored_df: DataFrame, false_rejection_rate: float) -> DataFrame:
    """Flag texts whose cross-entropy z-score is too high, using a length-adjusted variance."""
    entropy = col("cross_entropy")
    weight = _length_weight(col("length"))
    mean = F.sum(weight * entropy) / F.sum(weight)
    variance = (F.sum(weight * entropy**2) - F.sum(weight) * mean**2) / count("*")
    calibration_df = (
        scored_df.filter(col("expected") == col("lang_pred"))
        .groupBy("lang_pred")
        .agg(
            mean.alias("mean"),
            variance.alias("variance"),
            count("*").alias("documents"),
        )
        .filter((col("documents") >= MIN_CALIBRATION_DOCS) & (col("variance") > 1e-6))
    )
    z_threshold = (1 / false_rejection_rate - 1) ** 0.5
    excess_bits = entropy - coalesce("mean", "sample_mean")
    stddev = sqrt(coalesce("variance", "sample_variance"))
    is_outlier = (excess_bits * sqrt(weight) > z_threshold * stddev) & (
        excess_bits > MIN_EXCESS_BITS
    )
    is_unknown_language = col("mean").isNull() & (col("unforeseen") * 2 > col("length"))
    is_rejected = ~col("has_letter") | is_outlier.eqNullSafe(True) | is_unknown_language
    return scored_df.join(F.broadcast(calibration_df), "lang_pred", "left").select(
        "doc_id", "lang_pred", "score", "cross_entropy", is_rejected.alias("rejected")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the labels ``held_out`` for evaluation."""
    is_held_out = assign_fold(4) == 2
    predictions_df = identify_languages(
        read_documents(spark, data_dir), when(~is_held_out, col("lang"))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[1:]
    )
